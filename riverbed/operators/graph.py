"""Stationary rank (PageRank) of a weighted directed graph held as an edge DataFrame.

Edges are ``src, dst, weight``.  With N nodes and damping d, the rank solves
``r(v) = (1-d)/N + d * (sum_{u->v} r(u) w(u,v)/out(u) + sum_{u dangling} r(u)/N)``.

The dangling term is the same number for every node, so ``r`` is proportional to
the solution ``x`` of ``x(v) = 1/N + d * sum_{u->v} x(u) w(u,v)/out(u)``.  Each
round computes the right side from the last values with one join and one
aggregation, whatever the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 400,
             rounds_per_checkpoint: int = 4) -> DataFrame:
    """Rank of every node: ``node, rank`` (ranks sum to 1).

    Stops when the L1 distance to the fixed point, bounded from the last round's
    movement, is below ``tol`` times the values' sum.  Raises ``RuntimeError`` if
    that takes more than ``max_rounds``.  Values are checkpointed every
    ``rounds_per_checkpoint`` rounds, so a lost executor costs at most that many.
    """
    spark = edges.sparkSession
    node_type = edges.schema["src"].dataType.simpleString()
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    # A link of no weight from each node to itself keeps nodes without incoming links
    # and brings a node's last value to its new one.
    links = (edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share"), F.lit(False).alias("own"))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("own")))
             .repartition("src").cache())
    n = links.where("own").count()
    if n == 0:
        links.unpersist()
        return spark.createDataFrame([], f"node {node_type}, rank double")
    # Without dangling nodes the values sum to 1/(1-d) from the start, and only their differences have to settle.
    ranks = links.where("own").select(F.col("src").alias("node"), F.lit(1.0 / n / (1.0 - damping)).alias("x"))
    for done in range(rounds_per_checkpoint, max_rounds + rounds_per_checkpoint, rounds_per_checkpoint):
        for _ in range(rounds_per_checkpoint):
            ranks = (links.join(ranks.select(F.col("node").alias("src"), "x"), "src").groupBy(F.col("dst").alias("node"))
                     .agg((F.lit(1.0 / n) + damping * F.sum(F.col("x") * F.col("share"))).alias("x"),
                          F.max(F.when(F.col("own"), F.col("x"))).alias("last")))
        ranks = ranks.checkpoint()
        moved, total = ranks.agg(F.sum(F.abs(F.col("x") - F.col("last"))), F.sum("x")).first()
        # Each round contracts the L1 error by at least d: ||x - x*|| <= d * moved / (1 - d).
        if damping * moved <= tol * total * (1.0 - damping):
            links.unpersist()
            return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))
    links.unpersist()
    raise RuntimeError(f"page rank has not converged after {done} rounds")
