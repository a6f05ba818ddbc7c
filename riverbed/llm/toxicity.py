"""Find toxic words with a linear-chain conditional random field, and score documents by them.

Labels say only which documents are toxic.  Words and word beginnings that are found in
toxic documents and hardly ever in clean ones are counted in Spark; tokens that carry one
are the labelled tokens on which the field is trained.  The field then gives every token
of a text its marginal chance of being toxic, by the forward-backward recursion.  A
document's score is its likeliest token's chance, and runs of likely tokens are its spans.

Fitting sees a bounded number of labelled rows; scoring is row by row and reads whole texts.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import fold, sample_by_label, saved, with_text_columns
from riverbed.sources.tables import read_table

#: Labelled documents that fitting reads at most.
FIT_ROWS = 10_000
#: Part of them that toxic and clean ones share evenly, so that rare toxic ones are seen.  Most stay
#: clean: it takes many clean texts to tell a toxic word from one that is only rare.
EVEN = 0.2
#: Toxic documents that a word or word beginning must be found in (half of them, if there are fewer than twice
#: as many), and clean ones per toxic one at most.
LEAST_TOXIC, MOST_CLEAN = 6, 0.02
#: Toxic tokens make up at least this share of the training tokens; where they are rarer, their runs are repeated.
TOXIC_SHARE = 0.01
#: A token or document counts as toxic from this chance on.
THRESHOLD = 0.5

BUCKETS = 1 << 17
REMEMBERED_WORDS = 400_000
BEGINNINGS = (4, 5)


def _core(word: str) -> str:
    return re.sub(r"^\W+|\W+$", "", word.lower())


def _traits(word: str) -> list[int]:
    """Hash buckets of what the field knows about a token: its core, beginnings and ending."""
    w = _core(word)
    return [zlib.crc32(f"{k}{part}".encode()) % BUCKETS
            for k, part in (("=", w), ("3", w[:3]), ("4", w[:4]), ("5", w[:5]), ("e", w[-3:]), ("n", str(min(len(w), 9))))]


def _carried(evidence: np.ndarray, first: np.ndarray, step: np.ndarray, start: np.ndarray, block: int = 256) -> np.ndarray:
    """Odds of the toxic state at each token, given the tokens before it and its own evidence.

    The stream of all texts is cut into blocks that advance in step.  Each step is a
    2 x 2 matrix; the product over a block carries the odds into the next one.  At the
    ``first`` token of a text the matrix has equal columns, which forgets what came before.
    """
    size = len(evidence)
    rows = -(-size // block)
    lay = lambda x, fill: np.pad(x, (0, rows * block - size), constant_values=fill).reshape(rows, block).T
    e, new = lay(evidence, 1.0), lay(first, True)
    clean_clean = np.where(new, start[0], step[0, 0])
    toxic_clean = np.where(new, start[0], step[1, 0])
    clean_toxic = np.where(new, start[1], step[0, 1]) * e
    toxic_toxic = np.where(new, start[1], step[1, 1]) * e
    a, b, c, d = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for t in range(block):
        a, b, c, d = (clean_clean[t] * a + toxic_clean[t] * c, clean_clean[t] * b + toxic_clean[t] * d,
                      clean_toxic[t] * a + toxic_toxic[t] * c, clean_toxic[t] * b + toxic_toxic[t] * d)
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    entry, odds = np.empty(rows), 0.0
    for r in range(rows):
        entry[r] = odds
        odds = (c[r] + d[r] * odds) / max(a[r] + b[r] * odds, 1e-300)
    out = np.empty((block, rows))
    for t in range(block):
        entry = (clean_toxic[t] + toxic_toxic[t] * entry) / (clean_clean[t] + toxic_clean[t] * entry)
        out[t] = entry
    return out.T.ravel()[:size]


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    bias: float = -3.0
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # log weights, from state to state

    def both_ways(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds from the left and from the right; both include the token's own evidence (its odds on its own)."""
        step, last = np.exp(self.step), np.append(first[1:], True)
        left = _carried(evidence, first, step, np.ones(2))
        return left, _carried(evidence[::-1], last[::-1], step.T, np.ones(2))[::-1]

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(evidence):
            return np.zeros(0)
        left, right = self.both_ways(evidence, first)
        odds = left * right / evidence
        return odds / (1 + odds)


class _Evidence(dict):
    """Each word's odds of being toxic on its own; fills itself, as words come again and again."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.bias, self.weights = model.bias, model.weights.tolist()  # plain numbers: words come one by one

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        score = self.bias + sum(map(self.weights.__getitem__, _traits(word)))
        odds = self[word] = math.exp(min(max(score, -20.0), 20.0))
        return odds


def train(sentences: list[list[str]], labels: list[list[int]], rounds: int = 80, decay: float = 1e-5) -> ToxicityModel:
    """Fit the field to labelled token runs by gradient steps on the log likelihood."""
    model = ToxicityModel()
    y = np.array([v for run in labels for v in run], float)
    if not y.any():
        return model
    first = np.zeros(len(y), bool)
    first[np.cumsum([0, *map(len, sentences)])[:-1]] = True
    known: dict[str, list[int]] = {}
    traits = np.array([known[w] if w in known else known.setdefault(w, _traits(w)) for run in sentences for w in run])
    inner = ~first
    before = np.flatnonzero(inner) - 1
    pair = (y[before] * 2 + y[inner]).astype(int)
    observed = np.bincount(pair, minlength=4) / len(y)
    flat = [model.weights, np.zeros(1) + model.bias, model.step]
    first_moment, second = [np.zeros_like(w) for w in flat], [np.zeros_like(w) for w in flat]
    for k in range(1, rounds + 1):
        model.bias = float(flat[1][0])
        evidence = np.exp(np.clip(model.bias + model.weights[traits].sum(1), -20, 20))
        left, right = model.both_ways(evidence, first)
        odds = left * right / evidence
        error = (odds / (1 + odds) - y) / len(y)
        l, r, s = left[before], right[inner], np.exp(model.step)
        both = np.array([s[0, 0] * np.ones_like(l), s[0, 1] * r, s[1, 0] * l, s[1, 1] * l * r])
        expected = (both / both.sum(0)).sum(1) / len(y)
        slopes = [np.bincount(traits.ravel(), np.repeat(error, traits.shape[1]), BUCKETS) + decay * model.weights,
                  np.array([error.sum()]), (expected - observed).reshape(2, 2)]
        for w, g, m, v in zip(flat, slopes, first_moment, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.15 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-7)
    model.bias = float(flat[1][0])
    return model


def toxic_keys(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> set[str]:
    """Words (``=word``) and word beginnings that mark toxic documents, counted over all rows of ``labelled``.

    Near copies count once, or every rare word of a much copied toxic text would seem
    toxic; texts that share their longest word and their last three are taken for copies.
    """
    words = F.array_distinct(F.transform(F.split(F.lower(text_col), r"\s+"),
                                         lambda w: F.regexp_replace(w, r"(?U)^\W+|\W+$", "")))
    keys = F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit("="), w)),
                                     *[F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n),
                                                   lambda w, n=n: F.substring(w, 1, n)) for n in BEGINNINGS]))
    toxic = F.col(label_col) == 1
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w), w)))
    last = F.substring_index(F.rtrim(F.col(text_col)), " ", -3)
    # Of copies, the one with the smallest hash counts, whatever the order of rows.
    distinct = (labelled.groupBy(longest.alias("longest"), last.alias("last"))
                .agg(F.min_by(F.struct(toxic.alias("toxic"), keys.alias("keys")), F.struct(F.xxhash64(text_col), toxic)).alias("one")).select("one.*"))
    least = min(LEAST_TOXIC, (distinct.where("toxic").count() + 1) // 2)
    counted = (distinct.select("toxic", F.explode("keys").alias("key")).groupBy("key")
               .agg(F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_clean")))
    marking = counted.where((F.col("in_toxic") >= max(least, 1)) & (F.col("in_clean") <= MOST_CLEAN * F.col("in_toxic")))
    return {row.key for row in marking.select("key").toLocalIterator()}


def _token_label(word: str, keys: set[str]) -> int:
    w = _core(word)
    return int(f"={w}" in keys or any(w[:n] in keys for n in BEGINNINGS if len(w) >= n))


def labelled_runs(words: list[str], toxic: bool, keys: set[str], around: int = 6, most: int = 6) -> list[tuple[list[str], list[int]]]:
    """Runs of tokens with labels: the surroundings of toxic tokens, and one run from the middle of a clean text."""
    if not toxic:
        middle = max(0, len(words) // 2 - 3 * around)
        run = words[middle:middle + 6 * around]
        return [(run, [0] * len(run))] if run else []
    marked = [_token_label(w, keys) for w in words]
    out, after = [], 0
    for place, label in enumerate(marked):
        if label and place >= after and len(out) < most:
            begin, after = max(0, place - around), place + around
            out.append((words[begin:after], marked[begin:after]))
    return out


def fit_documents(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                  rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on about ``rows`` labelled documents at most.  Short token runs reach the driver, not whole texts.

    Without any toxic example, every token is taken for clean.
    """
    known = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sample = sample_by_label(known, id_col, label_col, rows, EVEN).select(text_col, label_col)
    keys = toxic_keys(sample, text_col, label_col)
    schema = "words array<string>, labels array<int>"

    def cut(batches):
        for batch in batches:
            runs = [run for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for run in labelled_runs(text.split(), label == 1, keys)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in runs], pa.list_(pa.string())),
                                              pa.array([r[1] for r in runs], pa.list_(pa.int32()))],
                                             names=["words", "labels"])

    runs = sample.mapInArrow(cut, schema).toArrow()
    words, labels = runs.column("words").to_pylist(), runs.column("labels").to_pylist()
    marked = [k for k, run in enumerate(labels) if any(run)]
    if marked:
        again = math.ceil(TOXIC_SHARE * sum(map(len, labels)) / sum(map(sum, labels))) - 1
        words += [words[k] for k in marked] * again
        labels += [labels[k] for k in marked] * again
    return train(words, labels)


def toxic_spans(text: str, chances: np.ndarray) -> list[dict]:
    """Runs of toxic tokens as character offsets, with the likeliest token's chance."""
    hot = np.flatnonzero(chances >= THRESHOLD)
    if not len(hot):
        return []
    places = [m.span() for m in re.finditer(r"\S+", text)]
    runs = np.split(hot, np.flatnonzero(np.diff(hot) > 1) + 1)
    return [{"start": places[r[0]][0], "end": places[r[-1]][1], "chance": float(chances[r].max())} for r in runs]


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("chance", T.DoubleType())]))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score",
                   spans_col: str = "toxic_spans") -> DataFrame:
    """Add each whole text's score from 0 to 1 and its toxic spans (start, end, chance; in characters).

    A null or empty text scores 0 and has no span.  Columns that have the name of a new one are replaced.
    """
    def start():
        evidence = _Evidence(model)

        def score(texts: pa.Array) -> list:
            texts = [t or "" for t in texts.to_pylist()]
            words = [t.split() for t in texts]
            ends = np.cumsum([0, *map(len, words)])
            odds = np.fromiter((o for run in words for o in map(evidence.__getitem__, run)), float, int(ends[-1]))
            first = np.zeros(len(odds), bool)
            first[ends[:-1][np.diff(ends) > 0]] = True
            chances = model.marginals(odds, first)
            parts = [chances[a:b] for a, b in zip(ends, ends[1:])]
            best = [float(p.max()) if len(p) else 0.0 for p in parts]
            spans = [toxic_spans(t, p) if b >= THRESHOLD else [] for t, p, b in zip(texts, parts, best)]
            return [pa.array(best, pa.float64()), pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])))]

        return score

    return with_text_columns(df, text_col, [T.StructField(score_col, T.DoubleType()), T.StructField(spans_col, SPANS)], start)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a field that learns from four of five folds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    # Labels are sampled first: the texts of at most FIT_ROWS documents are read for training, and no other text is moved.
    chosen = sample_by_label(labels.where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull()), "doc_id", "toxic", FIT_ROWS, EVEN)
    model = fit_documents(saved(documents.join(F.broadcast(chosen), "doc_id"), "toxicity-sample"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
