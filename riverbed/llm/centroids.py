"""Cluster vectors around moving centroids, each vector finding its centroid by Orchard's search.

Every centroid keeps a list of the others, nearest first.  A vector scans the list of the
best centroid it knows; once it meets a closer one it jumps to that one's list, without
measuring any centroid twice.  It can stop at the first centroid strictly farther than
twice its current distance, as the triangle inequality rules out all that follow.

Vectors are turned into whole numbers first.  So all distances, sums and means are exact,
and the clusters do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import saved
from riverbed.sources.tables import read_table

#: Whole numbers up to this size keep squared distances within 64 bits, for up to 128 components.
LARGEST = 2 ** 27
#: Vectors that one call of the search gets at most.
SLICE_ROWS = 4096


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", difference, difference)


class Orchard:
    """Finds the nearest of ``centroids`` (k rows of whole numbers); of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = squared(centroids[:, None, :] - centroids[None, :, :])
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's centroid and the squared distance to it.  All vectors scan side by side."""
        rows, k = len(vectors), len(self.centroids)
        best, place = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        distance = squared(vectors - self.centroids[0])
        seen = np.zeros((rows, k), bool)
        seen[:, 0] = True
        active = np.arange(rows)
        while len(active):
            # Squared: farther than twice the distance means more than four times its square.
            reach = self.apart[best[active], place[active]]
            active = active[(reach + 3) // 4 <= distance[active]]
            other = self.lists[best[active], place[active]]
            fresh = ~seen[active, other]
            asking, asked = active[fresh], other[fresh]
            seen[asking, asked] = True
            found = squared(vectors[asking] - self.centroids[asked])
            closer = (found < distance[asking]) | ((found == distance[asking]) & (asked < best[asking]))
            place[active] += 1
            moved = asking[closer]
            best[moved], distance[moved], place[moved] = asked[closer], found[closer], 0
            active = active[place[active] < k]
        return best, distance


def whole_vectors(df: DataFrame, vector_col: str, size: int, scale: int) -> DataFrame:
    """Keep usable vectors and turn each component x into floor(``scale`` * x)."""
    vector = F.col(vector_col).cast("array<double>")
    fine = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) * scale < LARGEST))
    return df.where(fine).withColumn("_whole", F.transform(vector, lambda x: F.floor(x * scale).cast("int")))


def _numbers(batch: pa.RecordBatch, size: int):
    """The vectors of a batch as rows of 64-bit whole numbers, a slice at a time."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        part = batch.slice(start, SLICE_ROWS)
        yield part, part.column("_whole").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Replace each centroid by the floor of its vectors' mean; one without vectors stays."""
    k, size = centroids.shape

    def add(batches):
        search, sums, counts = Orchard(centroids), np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, rows in _numbers(batch, size):
                cluster, _ = search.nearest(rows)
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                sums[present] += np.add.reduceat(rows[order], first, axis=0)
                counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "members", "sums"])

    parts = vectors.mapInArrow(add, "cluster long, members long, sums array<long>")
    means = (parts.select("cluster", "members", F.posexplode("sums").alias("at", "part"))
             .groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")))
    moved = centroids.copy()
    for row in means.collect():  # k times size rows, whatever the table holds
        moved[row.cluster, row.at] = int(row.total) // row.members
    return moved


def cluster(df: DataFrame, clusters: int, rounds: int, size: int, scale: int = 256, id_col: str = "vec_id",
            vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """Return ``id_col``, cluster, distance, cluster_inertia, inertia and centroid_sha256 for each usable vector.

    Usable vectors have ``size`` components, none null, not finite or of ``LARGEST`` / ``scale``
    and more; other rows and rows without an id are left out.  Rows that share an id are clustered each
    on their own.  The first centroids are the vectors whose SHA-256 of "``seed``:id" is
    smallest.  With fewer usable vectors than ``clusters``, each starts a cluster.  Distances are squared.
    """
    whole = whole_vectors(df.where(F.col(id_col).isNotNull()), vector_col, size, scale).select(F.col(id_col), "_whole")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first: list = whole.orderBy(draw, "_whole").limit(clusters).select("_whole").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, size)
    vectors = whole.select("_whole")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)

    schema = T.StructType([whole.schema[id_col], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def assign(batches):
        search = Orchard(centroids)
        for batch in batches:
            for part, rows in _numbers(batch, size):
                found, distance = search.nearest(rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.astype(np.int32)), pa.array(distance)], names=schema.names)

    assigned = saved(whole.mapInArrow(assign, schema), "clusters")
    digests = [(i, ",".join(map(str, row))) for i, row in enumerate(centroids.tolist())]
    names = df.sparkSession.createDataFrame(digests, "cluster int, numbers string").select("cluster", F.sha2("numbers", 256).alias("centroid_sha256"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    return (assigned.join(F.broadcast(inertia.join(names, "cluster").join(total)), "cluster")  # one row per cluster
            .select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the embeddings around 40 centroids that have moved five times."""
    return cluster(read_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, size=64, seed=2)
