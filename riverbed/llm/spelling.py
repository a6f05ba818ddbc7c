"""Group spelling variants: words that are one letter away from a much more frequent word.

An index holds, for each position and letter, one bit for each word that has that letter
there.  A word is compared with all words of the index at once: one set of bits follows the
words that have matched without an error so far, three others those with one letter
replaced, inserted or deleted, which are looked up one position further or back.

Two words that differ by one letter have the same first half or the same second half.  So
words meet in groups of equal halves, each with an index of its own.  No pairs of words are
written: each word gets the number of words near it and the most frequent of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.common import in_cells, saved, whole_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that one index holds, about.
INDEX_WORDS = 4096


def letter_runs(df: DataFrame, text_col: str = "text", least_letters: int = 7) -> DataFrame:
    """One row for each run of at least ``least_letters`` letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z lower-cased.

    The run is in the column ``word``, which replaces ``text_col``; the other columns are kept.  A null text has no runs.
    """
    others = [c for c in df.columns if c.lower() not in (text_col.lower(), "word")]
    run = F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-zÀ-ÿ]{%d,}" % least_letters), F.lit(0)))
    return df.select(*others, run.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


class PositionIndex:
    """Bits of the words that have a letter at a position, for a list of distinct words."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.sized: dict[int, int] = defaultdict(int)
        self.all = (1 << len(words)) - 1
        for k, word in enumerate(words):
            self.sized[len(word)] |= 1 << k
            for place in enumerate(word):
                self.at[place] |= 1 << k

    def near(self, word: str, shorter: int, later_half: bool) -> int:
        """Bits of the words one letter away from ``word``, where the shorter word of the pair has ``shorter`` letters.

        With ``later_half``, words that share the first half are left out: they meet in another group.
        """
        at, same, replaced, longer, fewer, half = self.at.get, self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            if i == shorter // 2 and later_half:
                half = same
            here = at((i, letter), 0)
            longer = (longer | same) & at((i + 1, letter), 0)
            fewer = fewer & at((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            if not (same or replaced or longer or fewer):
                return 0
        size = len(word)
        if size > shorter:
            found = fewer & self.sized.get(size - 1, 0)
        else:
            found = replaced & self.sized.get(size, 0) | (longer | same) & self.sized.get(size + 1, 0)
        return found & ~half


def _best_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asking word of a group the number of near words and the most frequent one."""
    names = ["word", "n_near", "form_n", "form"]
    rows: list[tuple] = []
    for group in whole_groups(batches, ["shorter", "later_half", "half", "cell"]):
        words, counts = group.column("word").to_pylist(), group.column("n").to_pylist()
        shorter, later_half = group.column("shorter")[0].as_py(), group.column("later_half")[0].as_py()
        # The most frequent word has the lowest bit; of equally frequent ones the first in the alphabet.
        listed = sorted((-n, w) for w, n, there in zip(words, counts, group.column("listed").to_pylist()) if there)
        index = PositionIndex([w for _, w in listed])
        for word, asks in zip(words, group.column("asks").to_pylist()):
            if asks and (found := index.near(word, shorter, later_half)):
                n, form = listed[(found & -found).bit_length() - 1]
                rows.append((word, found.bit_count(), -n, form))
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def spelling_variants(runs: DataFrame, least_letters: int = 7, least_count: int = 2, factor: int = 10,
                      index_words: int = INDEX_WORDS) -> DataFrame:
    """Return word, n, n_near, form, form_n and root for each distinct ``word`` of ``runs``, which has a row per occurrence.

    Words with fewer than ``least_letters`` letters or ``least_count`` occurrences, and null
    ones, take no part.  Words are near if one letter inserted, deleted or replaced turns one into the other.
    A word's form is the most frequent near word (of equally frequent ones the first in
    code-point order), if that is at least ``factor`` times (2 or more) as frequent.  root is where the forms of
    forms end: the word itself if it has no form.  n_near counts the near words.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = saved(runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count), "words")
    size = F.length("word")

    def half(shorter, later: bool):
        first = F.floor(shorter / 2).cast("int")
        part = F.substring("word", size - (shorter - first) + 1, shorter - first) if later else F.substring("word", F.lit(1), first)
        return F.struct(shorter.alias("shorter"), F.lit(later).alias("later_half"), part.alias("half"))

    keys = F.array(*[half(shorter, later) for shorter in (size, size - 1) for later in (False, True)])
    keyed = words.withColumn("key", F.explode(keys)).select("word", "n", "key.*").where(F.col("shorter") >= least_letters)
    group = ["shorter", "later_half", "half"]
    shared = keyed.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    cells = in_cells(keyed.join(shared, group), "size", index_words, F.xxhash64("word"))
    near = (cells.repartition(*group, "cell").sortWithinPartitions(*group, "cell")
            .mapInArrow(_best_near, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")))
    frequent = -F.col("best.order") >= factor * F.col("n")
    found = saved(words.join(near, "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
                          F.when(frequent, -F.col("best.order")).alias("form_n")), "variants")
    return found.join(_roots(found.where("form IS NOT NULL").select("word", "form")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their end.  Each turn doubles the steps taken; frequencies grow with each step, so few are needed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(further, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
