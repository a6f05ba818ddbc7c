"""Find the nearest vectors by angle with a forest of random-projection trees.

Each tree halves a bounded sample again and again along random directions.  Every vector,
not only the sample, is filed under its leaf in each tree.  A query walks all trees with
one shared priority queue: the branch it came closest to taking, in any tree, is opened
next.  What its leaves hold is then ranked exactly, in double precision.

Leaves meet queries through a co-grouped join.  A leaf with many vectors or queries is split
into blocks, and each block of its vectors meets each block of its queries, so what a task
holds is bounded however large the table is.  Equal vectors are filed once per wanted
neighbour, and equal queries are searched once.
"""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.common import bounded_sample, saved
from riverbed.sources.tables import read_table

#: Vectors that the trees are grown on at most.  Raise it with the data to rank fewer candidates.
FIT_ROWS = 50_000
TREES, LEAF_ROWS, LEAVES = 12, 256, 150
#: Vectors and queries that one task compares, on average over the blocks of a leaf.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048


@dataclass
class Tree:
    """Nodes with a direction, a threshold and two children; a child below 0 is leaf number -1 - child."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("nd,nd->n", vectors[inner], self.directions[at]) > self.thresholds[at]
            node[inner] = self.children[at, side.astype(int)]
        return -1 - node


def grow(sample: np.ndarray, random: np.random.Generator, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Split at the median along the line between two random vectors until ``leaf_rows`` are left."""
    directions, thresholds, children = [], [], []
    found = 0
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        place = len(directions)
        line = sample[random.choice(rows, 2)] if len(rows) > leaf_rows else None
        direction = (line[0] - line[1]) / max(np.linalg.norm(line[0] - line[1]), 1e-12) if line is not None else None
        along = sample[rows] @ direction if direction is not None else np.zeros(1)
        middle = np.median(along)
        if len(rows) <= leaf_rows or (along > middle).all() or not (along > middle).any():
            if parent < 0:  # a tree always has a root
                directions.append(np.zeros(sample.shape[1])), thresholds.append(0.0), children.append([-1, -1])
            else:
                children[parent][side], found = -1 - found, found + 1
            continue
        directions.append(direction), thresholds.append(middle), children.append([0, 0])
        if parent >= 0:
            children[parent][side] = place
        waiting += [(rows[along <= middle], place, 0), (rows[along > middle], place, 1)]
    return Tree(np.array(directions), np.array(thresholds), np.array(children))


def search_leaves(trees: list[Tree], query: np.ndarray, leaves: int = LEAVES) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that one queue over all trees reaches first."""
    margins = [tree.directions @ query - tree.thresholds for tree in trees]
    queue, found = [(0.0, t, 0) for t in range(len(trees))], []
    while queue and len(found) < leaves:
        missed, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near, far = trees[t].children[node][::-1] if margin > 0 else trees[t].children[node]
            heapq.heappush(queue, (missed + margin * margin, t, int(far)))
            node = int(near)
        found.append((t, -1 - node))
    return found


def nearest(df: DataFrame, queries: DataFrame, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            fit_rows: int = FIT_ROWS, leaves: int = LEAVES) -> DataFrame:
    """Return query_id, rank (from 1), ``id_col`` and score (cosine) of the ``count`` nearest rows found for each query.

    ``queries`` has the same two columns as ``df``.  A query's own row is left out; equal
    scores are ranked by the smaller id.  Vectors that are null or zero, hold a null or
    a number that is not finite, or do not have the most frequent length of the sample take no part.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return rows.where(F.col(id_col).isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    spark, vectors, asked = df.sparkSession, usable(df), usable(queries)
    sample = bounded_sample(vectors, "id", fit_rows).select("vector").toArrow().column("vector").to_pylist()
    if not sample:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    size, _ = max(Counter(map(len, sample)).items(), key=lambda known: (known[1], known[0]))
    sample = np.array([v for v in sample if len(v) == size])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    random = np.random.default_rng(3)
    forest = spark.sparkContext.broadcast([grow(sample, random) for _ in range(TREES)])

    def unit(column) -> np.ndarray:
        rows = np.array(column.to_pylist(), float).reshape(-1, size)
        largest = np.abs(rows).max(1, keepdims=True)  # keeps huge and tiny numbers from over- or underflow
        return rows / largest / np.linalg.norm(rows / largest, axis=1, keepdims=True)

    def file(batches):
        for batch in batches:
            rows = unit(batch.column("vector"))
            found = np.stack([tree.leaves(rows) + (t << 32) for t, tree in enumerate(forest.value)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    def route(batches):
        for batch in batches:
            found = [[(t << 32) + leaf for t, leaf in search_leaves(forest.value, row, leaves)] for row in unit(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, wanted = right.column("id").to_numpy(), left.column("id").to_numpy()
        scores = np.zeros((0, 0))
        if len(ids) and len(wanted):
            scores = np.einsum("qd,nd->qn", unit(left.column("vector")), unit(right.column("vector")))
        best = [np.lexsort((ids, -row))[:count + 1] for row in scores]
        return pa.table({"first_query": pa.array(np.repeat(wanted, [len(b) for b in best]) if best else [], pa.int64()),
                         "found": pa.array(np.concatenate([ids[b] for b in best]) if best else [], pa.int64()),
                         "score": pa.array(np.concatenate([r[b] for r, b in zip(scores, best)]) if best else [], pa.float64())})

    same = F.size("vector") == size
    # Of equal vectors only the smallest ids can be among the nearest, and one more in place of the query itself.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    filed = vectors.where(same).withColumn("copy", copies).where(F.col("copy") <= count + 1).drop("copy")
    asked = saved(asked.where(same), "vector-queries")
    once = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    schema = "id long, vector array<double>, leaves array<long>"
    once, filed = saved(once.mapInArrow(route, schema), "routed-queries"), saved(filed.mapInArrow(file, schema), "filed-vectors")

    def blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
        return rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row per leaf of the forest, whose size the sample bounds.
    split = F.broadcast(blocks(once, "query_blocks", BLOCK_QUERIES).join(blocks(filed, "vector_blocks", BLOCK_VECTORS), "leaf"))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row into one block of its own kind, once for every block of the other kind."""
        return (rows.select(F.explode("leaves").alias("leaf"), "id", "vector").join(split, "leaf")
                .select("leaf", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
                        F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector"))

    place = ["leaf", "query_blocks", "vector_blocks"]
    found = (spread(once, "query_blocks", "vector_blocks").groupBy(*place)
             .cogroup(spread(filed, "vector_blocks", "query_blocks").groupBy(*place))
             .applyInArrow(rank, "first_query long, found long, score double")
             .groupBy("first_query", "found").agg(F.max("score").alias("score")))
    nearest_first = Window.partitionBy("first_query").orderBy(F.desc("score"), "found")
    found = found.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= count + 1)
    lists = (found.groupBy("first_query").agg(F.array_sort(F.collect_list(F.struct("place", "found", "score"))).alias("list"))
             .join(once, F.col("first_query") == F.col("id")).select("vector", "list"))
    others = F.slice(F.filter("list", lambda x: x["found"] != F.col("id")), 1, count)
    return (asked.join(lists, "vector").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.found").alias(id_col), "one.score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
