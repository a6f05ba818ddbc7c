"""Group near copies of vectors: each joins the spherical caps it lies deepest in, and caps are compared inside.

The centres of the caps form a random product code: a vector is rotated and cut into parts,
each part has its own list of directions, and any choice of one direction a part is a centre.
So few directions make very many caps, and those closest to a vector are found part by
part, without looking at the others.  A vector enters all caps whose score comes within a
margin of its best one.  With a fixed limit instead, vectors that suit the code badly would enter no cap
at all, and a third of the links would be lost.

Vectors that share a cap are compared exactly, in blocks of bounded size.  No pairs leave a block:
it returns how many links each vector has and one vector that it is connected to.  A pair
that shares several caps counts in the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import in_cells, saved, whole_groups
from riverbed.llm.near_duplicates import connected
from riverbed.sources.tables import read_table

#: Caps for each vector of the largest label, so that vectors far apart seldom share one.
CAPS_PER_VECTOR = 1000
#: Directions a part has at most.  Larger tables cut their vectors into more parts.
PART_DIRECTIONS = 1024
#: How far below a vector's best score its caps may lie, in standard deviations of what a just linked vector's score differs by.
MARGIN = 1.4
BLOCK_ROWS = 512
SLICE_ROWS = 1024


def code_shape(vectors: int) -> tuple[int, int]:
    """Parts, at least three, and directions a part for a table with so many vectors under one label."""
    parts = 3
    while (directions := math.ceil((CAPS_PER_VECTOR * max(vectors, 1)) ** (1 / parts))) > PART_DIRECTIONS:
        parts += 1
    return parts, directions


@cache
def product_code(size: int, parts: int, directions: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and the unit directions of each part."""
    random = np.random.default_rng(11)
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    lists = [random.normal(size=(directions, len(p))) for p in np.array_split(np.arange(size), min(parts, size))]
    return rotation, [x / np.linalg.norm(x, axis=1, keepdims=True) for x in lists]


def caps(vectors: np.ndarray, similarity: float, parts: int, directions: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a unit vector's row and a cap it enters, in the order of rows."""
    rotation, lists = product_code(vectors.shape[1], parts, directions)
    margin = MARGIN * math.sqrt((2 - 2 * similarity) / vectors.shape[1])
    rotated, start = vectors @ rotation, 0
    rows, found, behind = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for part in lists:
        scores = rotated[:, start:start + part.shape[1]] @ part.T / math.sqrt(len(lists))
        start += part.shape[1]
        lag = behind[:, None] + (scores.max(1, keepdims=True) - scores)[rows]
        at, chosen = np.nonzero(lag <= margin)
        rows, found, behind = rows[at], found[at] * len(part) + chosen, lag[at, chosen]
    return rows, found


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1; scaled by the largest component first, so that huge ones do not overflow."""
    rows = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(group: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    """Links and a connected vector for the vectors of one block."""
    node, weight = group.column("node").to_numpy(), group.column("weight").to_numpy()
    asks = np.flatnonzero(group.column("asks").to_numpy(zero_copy_only=False))
    listed = np.flatnonzero(group.column("listed").to_numpy(zero_copy_only=False))
    vectors = unit_vectors(group.column("vector"))
    near = (vectors[asks] @ vectors[listed].T >= similarity) & (node[asks][:, None] != node[listed])
    counted = near
    if near.any():
        earlier = group.column("earlier")
        owner = np.repeat(np.arange(len(node)), earlier.value_lengths().to_numpy())
        _, place, times = np.unique(earlier.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = times > 1
        member = np.zeros((len(node), common.sum()), np.float32)
        kept = common[place]
        member[owner[kept], (np.cumsum(common) - 1)[place[kept]]] = 1
        counted = near & (member[asks] @ member[listed].T == 0)
    links = np.zeros(len(node), np.int64)
    links[asks] = counted @ weight[listed]
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        root[asks] = np.minimum(root[asks], np.where(near, root[listed], node.max()).min(1, initial=node.max()))
        root[listed] = np.minimum(root[listed], np.where(near, root[asks][:, None], node.max()).min(0, initial=node.max()))
    told = np.flatnonzero((links > 0) | (root != node))
    return pa.RecordBatch.from_arrays([pa.array(node[told]), pa.array(links[told]), pa.array(root[told])], names=["node", "links", "root"])


def close_vectors(df: DataFrame, similarity: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str | None = "label") -> DataFrame:
    """Return ``id_col``, n_links, component_id and kept for every row of ``df``.

    Rows are linked if their labels are equal and the cosine of their vectors is
    ``similarity`` or more.  n_links counts a row's links, component_id is the smallest id that links
    reach, and only the row whose own id that is gets ``kept``.  Vectors that are null or zero, or hold a null or
    a number that is not finite, have no links, nor have rows without a label or id; without ``label_col`` all rows are compared.
    Vectors of different lengths are never linked.  Rows that share an id are linked like others if their vectors
    are equal; if not, they count as one vector with the links of both.
    """
    vector = F.col(vector_col)
    if df.schema[vector_col].dataType.simpleString() != "array<float>":  # floats take half the space in shuffles
        vector = vector.cast("array<double>")
    fine = (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
            & F.col("label").isNotNull() & F.col("id").isNotNull())
    rows = df.select(F.col(id_col).alias("id"), vector_col, (F.col(label_col) if label_col else F.lit(0)).alias("label"))
    # Labels and lengths are told apart by the group; two seeds make 128 bits of digest.
    group = F.xxhash64("label", F.size(vector_col))
    rows = rows.select("id", F.when(fine, group).alias("group"), F.xxhash64(vector).alias("print"),
                       F.xxhash64(F.lit(1), vector).alias("print2"), F.when(fine, vector).alias("vector"))
    usable = rows.where("group IS NOT NULL")
    largest = usable.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    parts, directions = code_shape(largest)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                sizes = part.column("vector").value_lengths().to_numpy()
                for size in np.unique(sizes):
                    same = part.filter(pa.array(sizes == size))
                    at, found = caps(unit_vectors(same.column("vector")), similarity, parts, directions)
                    ends = np.searchsorted(at, np.arange(same.num_rows + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*same.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(found))],
                                                     names=["id", "group", "print", "print2", "caps"])

    schema = T.StructType([*usable.drop("vector").schema, T.StructField("caps", T.ArrayType(T.LongType()))])
    entered = usable.mapInArrow(enter, schema)
    # Equal vectors need no comparison: the smallest id stands for all of them.
    equal = ["group", "print", "print2"]
    classes = saved(entered.groupBy(*equal).agg(F.min("id").alias("node"), F.count("*").alias("weight"), F.first("caps").alias("caps")), "vector-classes")
    members = classes.select("group", "node", "print", "weight", F.explode("caps").alias("cap"))
    shared = members.groupBy("group", "cap").agg(F.count("*").alias("size")).where("size > 1")
    sharing = (members.join(shared, ["group", "cap"]).groupBy("group", "node", "print", "weight")
               .agg(F.sort_array(F.collect_list(F.struct("cap", "size"))).alias("caps")))
    vectors = usable.select(F.col("id").alias("node"), "group", "print", "vector")
    entries = (sharing.join(vectors, ["node", "group", "print"]).dropDuplicates(["node", "group", "print"]).withColumn("one", F.explode("caps"))
               .select("group", "node", "weight", "vector", "one.*", F.filter("caps.cap", lambda c: c < F.col("one.cap")).alias("earlier")))
    cells = in_cells(entries, "size", BLOCK_ROWS, F.xxhash64("node"))
    keys = ["group", "cap", "cell"]
    found = saved(cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: (_compare(block, similarity) for block in whole_groups(batches, keys)), "node long, links long, root long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    told = (classes.select(*equal, "node", "weight").join(links, "node", "left").join(components, "node", "left")
            .select(*equal, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return (rows.select("id", *equal).join(told, equal, "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of the same label whose cosine is 0.98 or more."""
    return close_vectors(read_table(spark, tables_dir, "embeddings"))
