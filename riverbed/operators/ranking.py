"""Per-group ranking, top-k and ranked text.

``rank_within`` numbers every row of a group without a window partitioned by
the group: a group holding a large share of all rows would be sorted by one
task.  ``top_n_per_group`` filters ``row_number() <= n`` over a window; Spark
plans this as ``WindowGroupLimit`` on both sides of the shuffle, so each map
task forwards at most ``n`` rows per group and a hot group never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Add a unique, gapless rank 1, 2, ... per group; ``order_by`` must make ranks unique.

    Rows are range-partitioned and sorted by (keys, order), so a big group
    spreads over consecutive partitions.  A row's rank is its position within
    its group's piece of a partition plus the row count of the group's pieces
    in earlier partitions.  Those counts come from one row per (group,
    partition) piece; a group has at most one piece per partition.  NULL keys
    form their own group.  The sorted rows are read twice, so they are cached:
    both reads then see the same partitions.
    """
    keys = list(keys)
    ordered = (df.orderBy(*[F.col(k) for k in keys], *order_by)
               .withColumn("_rk_pid", F.spark_partition_id())
               .withColumn("_rk_pos", F.monotonically_increasing_id())
               .cache())
    earlier = Window.partitionBy(*keys).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (ordered.groupBy(*keys, "_rk_pid")
              .agg(F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_pos").alias("_rk_first"))
              .withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0))))
    r, p = ordered.alias("_rk_r"), pieces.alias("_rk_p")
    cond = [F.col(f"_rk_r.{k}").eqNullSafe(F.col(f"_rk_p.{k}")) for k in keys]
    cond.append(F.col("_rk_r._rk_pid") == F.col("_rk_p._rk_pid"))
    rank = F.col("_rk_p._rk_off") + F.col("_rk_r._rk_pos") - F.col("_rk_p._rk_first") + 1
    return (r.join(p, cond)
            .select(*[F.col(f"_rk_r.{c}") for c in df.columns], rank.cast("int").alias(rank_col)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    n: int = 3, rank_col: str = "rank") -> DataFrame:
    """Keep at most ``n`` rows per group; ties never add rows."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def format_ranking(ranked: DataFrame, keys: Sequence[str], item: Column,
                   rank_col: str = "rank", out_col: str = "top_n", sep: str = ",") -> DataFrame:
    """One row per group with its items joined by ``sep`` in rank order.

    Apply after ``top_n_per_group`` so each collected list holds at most n items.
    """
    pairs = F.collect_list(F.struct(F.col(rank_col).alias("r"), item.alias("item")))
    return (ranked.groupBy(*keys)
            .agg(F.array_join(F.transform(F.array_sort(pairs), lambda p: p["item"]), sep)
                 .alias(out_col)))
