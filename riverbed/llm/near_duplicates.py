"""Group near copies of texts: one-permutation MinHash, banded buckets and star-shaped candidate links.

One hash of each word shingle is enough: its range is cut into bins, and each bin keeps
its smallest value.  Empty bins borrow from a bin that a fixed random walk finds first
("optimal densification"), so short texts keep the right chance to agree.  Texts that
agree on all bins of a band meet in a bucket.  A bucket pairs its members with one
centre instead of with each other; links are confirmed on the full shingle sets.

A star can miss a link between two members that are both unlike its centre.  Buckets whose members are
not all connected by then are gathered into crowds.  In a crowd, the texts outside its largest
connected part are compared with all others, in blocks of bounded size that return only
the links that connect something new.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import saved, whole_groups, with_text_columns
from riverbed.sources.tables import read_table

SHINGLE_WORDS = 5
BAND_BINS = 5
#: Chance that texts just similar enough share no bucket.
MISSED = 1e-6
#: Texts in one block of a crowd.
BLOCK_TEXTS = 256

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def band_count(percent: int) -> int:
    """Bands needed so that a pair of this similarity misses all of them with chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_BINS))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer words
    than a shingle holds count as one shingle; no words give none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(total)


class Signer:
    """Turns a shingle set into the keys of its buckets, one per band."""

    def __init__(self, bands: int):
        self.bands, self.bins = bands, bands * BAND_BINS
        self.edges = (np.arange(self.bins + 1, dtype=object) * (1 << 64) // self.bins)[:-1].astype(np.uint64)
        self.walk = np.random.default_rng(5).integers(0, self.bins, (64 * self.bins, self.bins))
        self.band = _mix(np.arange(1, bands + 1, dtype=np.uint64))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(hashes, self.edges)
        full = starts < np.append(starts[1:], len(hashes))
        values = np.where(full, hashes[np.minimum(starts, len(hashes) - 1)], np.uint64(0))
        empty, step = np.flatnonzero(~full), 0
        while len(empty):
            source = self.walk[step, empty]
            found = full[source]
            values[empty[found]] = values[source[found]]
            empty, step = empty[~found], step + 1
            if step == len(self.walk):  # practically out of reach: a set of few shingles and endless bad luck
                values[empty] = hashes[0]
                break
        key = self.band.copy()
        for column in values.reshape(self.bands, BAND_BINS).T:
            key = _mix(key + column)
        return key.view(np.int64)


def _sign(texts: DataFrame, text_col: str, bands: int) -> DataFrame:
    """Add n_shingles, set_id (a digest of the shingle set; null without words) and the bucket keys."""
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()),
              T.StructField("keys", T.ArrayType(T.LongType()))]

    def start():
        signer = Signer(bands)

        def sign(column: pa.Array) -> list:
            sets = [shingles(t) for t in column.to_pylist()]
            return [pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signer.keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))]

        return sign

    return with_text_columns(texts, text_col, fields, start)


def _shingle_sets(texts: DataFrame, text_col: str) -> DataFrame:
    field = T.StructField("shingles", T.ArrayType(T.LongType()))
    return with_text_columns(texts, text_col, [field], lambda: lambda column: [
        pa.array([shingles(t).view(np.int64) for t in column.to_pylist()], pa.list_(pa.int64()))]).drop(text_col)


def connected(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b) with the smallest node they can reach: (node, component).

    Each turn takes the smallest label among the neighbours and then that label's own
    label, so long chains shrink to half their length at least.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = (labels.join(near, F.col("node") == F.col("a"), "left")
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid")))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = saved(lower.join(jump, "mid", "left").select("node", "old", F.least("mid", "far").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels


def near_duplicates(df: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, n_shingles, component_id and kept for every row of ``df``.

    Texts are linked when their sets of five-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; component_id is the smallest id that links reach.
    Only the row whose own id that is gets ``kept``.  Texts without words (null,
    empty or white space) are linked with nothing and kept.  Rows with the same id
    count as one text and share its fate; rows without an id are linked to none and kept.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(_sign(texts, "text", band_count(percent)).drop("text"), "signatures")
    # Equal sets need no comparison: their smallest id stands for all of them.
    sets = signed.where("set_id IS NOT NULL AND id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("first_id"))
    firsts = signed.join(sets.select(F.col("first_id").alias("id"), "set_id"), ["id", "set_id"]).dropDuplicates(["id"])
    rows = firsts.select("id", F.explode("keys").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("centre")).where("size > 1").drop("size")
    members = saved(rows.join(buckets, "key"), "buckets")
    shared = members.select("id").distinct()
    shingle_sets = saved(_shingle_sets(texts.join(shared, "id", "left_semi").dropDuplicates(["id"]), "text"), "shingle-sets")

    pairs = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = _thinned(saved(_confirmed(pairs, shingle_sets, percent), "confirmed"))
    labels = connected(links)
    crowds = _crowds(members, labels)
    if not crowds.isEmpty():
        labels = connected(links.union(saved(_links_in_crowds(crowds, shingle_sets, percent), "confirmed")))
    joined = (sets.join(labels, F.col("first_id") == F.col("node"), "left")
              .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    return (signed.select("id", "n_shingles", "set_id").join(joined, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links with the same connected parts, for links from centres (a) to members (b) of their buckets.

    A member keeps the link to its smallest centre, and its other centres, at most one a band, are linked to that one.
    """
    centres = links.groupBy("b").agg(F.collect_set("a").alias("centres")).withColumn("a", F.array_min("centres"))
    between = centres.select("a", F.explode("centres").alias("b")).where("a <> b").distinct()
    return centres.select("a", "b").union(between)


def _confirmed(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    left = shingle_sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = shingle_sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"))


def _crowds(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (id, component, crowd) of the buckets that are not connected yet; buckets that share a member are one crowd."""
    now = (members.join(labels, F.col("id") == F.col("node"), "left")
           .select("key", "id", "centre", F.coalesce("component", "id").alias("component")))
    parted = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_members = saved(now.join(parted.select("key"), "key", "left_semi").select("id", "centre", "component").distinct(), "open-buckets")
    crowd = connected(_thinned(open_members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))))
    return saved(open_members.select("id", "component").distinct().join(crowd.toDF("id", "crowd"), "id"), "crowds")


def _links_in_crowds(crowds: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect different components of a crowd.

    Members outside the largest component ask, in blocks of ``BLOCK_TEXTS``; each block meets every block of the crowd.
    """
    parts = crowds.groupBy("crowd", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("crowd").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("largest"))
    sizes = sizes.select("crowd", F.col("largest.component").alias("main"), F.ceil(F.col("all") / BLOCK_TEXTS).alias("blocks"),
                         F.ceil((F.col("all") - F.col("largest.n")) / BLOCK_TEXTS).alias("asking"))
    asks = F.col("component") != F.col("main")

    def every(count: str):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    as_asked = F.transform(every("asking"), lambda i: F.struct(i.alias("row"), F.pmod(F.xxhash64("id"), "blocks").alias("column"), F.lit(False).alias("asks")))
    as_asking = F.transform(every("blocks"), lambda j: F.struct(F.pmod(F.xxhash64("id", F.lit(1)), "asking").alias("row"), j.alias("column"), F.lit(True).alias("asks")))
    cells = crowds.join(sizes, "crowd").select("id", "crowd", "component", F.explode(F.when(asks, F.concat(as_asking, as_asked)).otherwise(as_asked)).alias("cell"))
    keys = ["crowd", "row", "column"]
    filled = (cells.select("id", "crowd", "component", "cell.*").join(shingle_sets, "id")
              .repartition(*keys).sortWithinPartitions(*keys))
    return filled.mapInArrow(lambda batches: (_connections(block, percent) for block in whole_groups(batches, keys)),
                             T.StructType([T.StructField(c, crowds.schema["id"].dataType) for c in "ab"]))


def _connections(block: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Compare each asking text with all texts of the block that it is not connected with yet."""
    ids = block.column("id")
    asks = np.flatnonzero(block.column("asks").to_numpy(zero_copy_only=False))
    _, part = np.unique(block.column("component").to_numpy(zero_copy_only=False), return_inverse=True)
    sets = block.column("shingles")
    sizes = sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    found: list[tuple[int, int]] = []
    for x in asks:
        if (part == part[x]).all():
            continue
        own = np.zeros(len(distinct), np.int32)
        own[codes[starts[x]:starts[x] + sizes[x]]] = 1
        common = np.add.reduceat(own[codes], starts)
        near = np.flatnonzero((common * 100 >= (sizes + sizes[x] - common) * percent) & (part != part[x]))
        new, first = np.unique(part[near], return_index=True)
        found += [(x, near[k]) for k in first]
        part[np.isin(part, new)] = part[x]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 85 % or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 85)
