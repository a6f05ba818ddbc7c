"""Per-group ranks against a brute-force sort, with one group holding most rows."""

from collections import defaultdict
from contextlib import contextmanager

from pyspark.sql import functions as F

from riverbed.operators.ranking import rank_within, top_n_per_group


def _rows():
    rows = [("hot", f"u{i:04d}", (i * 37) % 101) for i in range(3000)]
    rows += [(f"g{i % 7}", f"v{i:03d}", i % 5) for i in range(70)]
    rows += [(None, "n1", 3), (None, "n2", 9), ("", "e1", 1)]
    return rows


def _brute(rows):
    groups = defaultdict(list)
    for area, uid, gold in rows:
        groups[area].append((-gold, uid))
    out = {}
    for area, members in groups.items():
        for i, (_g, uid) in enumerate(sorted(members), 1):
            out[(area, uid)] = i
    return out


@contextmanager
def _uncoalesced(spark):
    """Keep every shuffle partition, so small test data is still spread like a large input."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def test_rank_within_spreads_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "area string, uid string, gold int")
    order = [F.col("gold").desc(), F.col("uid")]
    with _uncoalesced(spark):
        # The sorted layout splits the hot group over several partitions, so ranks need offsets.
        hot_parts = (df.orderBy("area", *order).select("area", F.spark_partition_id().alias("p"))
                     .where(F.col("area") == "hot").select("p").distinct().count())
        assert hot_parts > 1
        ranked = rank_within(df, ["area"], order)
        got = {(r["area"], r["uid"]): r["rank"] for r in ranked.collect()}
    assert got == _brute(rows)
    assert ranked.columns == ["area", "uid", "gold", "rank"]


def test_top_n_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "area string, uid string, gold int")
    got = {(r["area"], r["uid"]): r["rank"]
           for r in top_n_per_group(df, ["area"], [F.col("gold").desc(), F.col("uid")], 3).collect()}
    assert got == {k: v for k, v in _brute(rows).items() if v <= 3}
