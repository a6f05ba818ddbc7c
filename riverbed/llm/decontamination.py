"""Find benchmark items inside documents, copied whole or slightly edited.

Every window of a document that is as long as an item and shares a word shingle with it,
aligned there, gets a 64-bit SimHash of its weighted shingles.  Fingerprints are cut into
one block more than the bits that may differ, so at least one block agrees exactly
and an equi-join on blocks finds every fingerprint within the radius.  The weighted
similarity of the shingles then confirms the match.

Only DataFrame functions run on the data.  Documents are scanned once without a shuffle
as long as the benchmark is small, and only those with a shared shingle are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

SHINGLE_WORDS = 5
#: Bits that may differ.  At a similarity of 0.8, about 10 of 64 do; 24 or more do in one of 100,000 cases.
RADIUS = 23
#: Benchmark shingles that are sent to every executor at most: four numbers each, 32 MB in all.  More are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, step: int = 1) -> Column:
    """Hashes of the word shingles that start at every ``step``-th word; none if there are too few words."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS,
                    F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1), F.lit(step)))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS)))


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row.

    Later expressions would otherwise repeat its expression, once per element inside
    a lambda; the optimiser does not copy an expression through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def simhash(hashes: Column) -> Column:
    """Each bit is the one that most hashes have there; a hash given twice weighs twice."""
    def bit(place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda total, h: total + F.call_function("getbit", h, place))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda total, place: total.bitwiseOR(bit(place)))


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint's ``RADIUS`` + 1 blocks, each with its number."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, begin).bitwiseAND(F.lit((1 << (end - begin)) - 1)) * 64 + number
                     for number, (begin, end) in enumerate(zip(cuts, cuts[1:]))])


def weighted_similarity(left: Column, right: Column) -> Column:
    """Sum of the smaller counts over the sum of the larger ones, for arrays that may repeat values."""
    def count(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value))

    common = F.aggregate(F.array_distinct(left), F.lit(0), lambda total, v: total + F.least(count(left, v), count(right, v)))
    return common / (F.size(left) + F.size(right) - common)


def _longest_sure_run(shingles: Column, similarity: float) -> Column:
    """How many shingles in a row a window surely shares with an item of so many, if it is this similar."""
    odd = F.floor(shingles * ((1 - similarity) / (1 + similarity)) + 1e-9)
    return F.ceil((shingles - odd) / (odd + 1))


def find_items(documents: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``item_col``, first_word, n_words and similarity: the best window for each pair.

    Words are compared without case and punctuation; first_word counts from 0.  Null
    and empty texts match nothing, nor do items of fewer than five words, which
    ordinary text holds by chance.  Among equally similar windows the first is given.
    Rows with the same id count as one document if their texts are equal.
    """
    known = computed(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body")), "words", text_words(F.col("body")))
    known = (computed(known.where(F.size("words") >= SHINGLE_WORDS), "item_shingles", _shingles(F.col("words")))
             .select("item", F.size("words").alias("n"), "item_shingles"))
    facts = known.agg(F.min(_longest_sure_run(F.size("item_shingles"), similarity)).alias("step"),
                      F.sum(F.size("item_shingles")).alias("shingles")).first()
    small = (facts.shingles or 0) <= BROADCAST_SHINGLES
    send = F.broadcast if small else (lambda df: df)

    # A window that is similar enough shares `step` shingles in a row, so one of them starts at a multiple of it.
    step = int(facts.step or 1)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    anchors = (computed(texts, "words", text_words(F.col("body")))
               .select("id", F.posexplode(_shingles(F.col("words"), step)).alias("nth", "hash")))
    known_anchors = known.select("n", F.posexplode("item_shingles").alias("offset", "hash")).distinct()
    starts = (anchors.join(send(known_anchors), "hash")
              .select("id", F.struct(F.greatest(F.col("nth") * step - F.col("offset"), F.lit(0)).alias("first_word"), "n").alias("window"))
              .groupBy("id").agg(F.collect_set("window").alias("windows")))  # no more than the text has words and items sizes

    held = computed(texts.join(starts, "id"), "words", text_words(F.col("body")))
    cut = (held.select("id", F.explode(F.transform("windows", lambda w: F.struct(
               w["first_word"].alias("first_word"), w["n"].alias("n"),
               F.slice("words", w["first_word"] + 1, w["n"]).alias("words")))).alias("w")).select("id", "w.*")
           .where(F.size("words") >= SHINGLE_WORDS))
    windows = computed(computed(cut, "shingles", _shingles(F.col("words"))).drop("words"), "print", simhash(F.col("shingles")))
    prints = computed(known, "item_print", simhash(F.col("item_shingles")))
    near = (windows.withColumn("block", F.explode(_blocks(F.col("print"))))
            .join(send(prints.withColumn("block", F.explode(_blocks(F.col("item_print"))))), ["n", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .dropDuplicates(["id", "first_word", "item"]))
    scored = (computed(near, "similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
              .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n")).alias("best")
    return (scored.groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("first_word"),
                    F.col("best.n").alias("n_words"), "best.similarity"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
