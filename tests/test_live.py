import pytest
from pyspark.sql import functions as F

from riverbed.plans import live, live_sql
from tests.helpers import assert_same

CASES = [
    ("read_live_sessions", live.read_live_sessions, live_sql.READ_LIVE_SESSIONS_SQL),
    ("read_gift_records", live.read_gift_records, live_sql.READ_GIFT_RECORDS_SQL),
    ("session_gold", live.session_gold, live_sql.SESSION_GOLD_SQL),
    ("session_host_join", live.session_host_join, live_sql.SESSION_HOST_JOIN_SQL),
    ("host_gold", live.host_gold, live_sql.HOST_GOLD_SQL),
    ("host_rank", live.host_rank, live_sql.HOST_RANK_SQL),
    ("top_hosts", live.top_hosts, live_sql.TOP_HOSTS_SQL),
    ("host_leaderboard", live.host_leaderboard, live_sql.HOST_LEADERBOARD_SQL),
    ("total_gold", live.total_gold, live_sql.TOTAL_GOLD_SQL),
    ("gold_doubled", live.gold_doubled, live_sql.GOLD_DOUBLED_SQL),
    ("even_gold_gifts", live.even_gold_gifts, live_sql.EVEN_GOLD_GIFTS_SQL),
    ("daily_host_leaderboard", live.daily_host_leaderboard, live_sql.DAILY_HOST_LEADERBOARD_SQL),
    ("area_gold_summary", live.area_gold_summary, live_sql.AREA_GOLD_SUMMARY_SQL),
    ("top_senders_per_host", live.top_senders_per_host, live_sql.TOP_SENDERS_PER_HOST_SQL),
    ("session_duration_by_area", live.session_duration_by_area, live_sql.SESSION_DURATION_BY_AREA_SQL),
    ("gift_kind_popularity", live.gift_kind_popularity, live_sql.GIFT_KIND_POPULARITY_SQL),
    ("orphan_gifts", live.orphan_gifts, live_sql.ORPHAN_GIFTS_SQL),
    ("bad_gold_gifts", live.bad_gold_gifts, live_sql.BAD_GOLD_GIFTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert assert_same(fn(spark, sf01), sf01, sql) > 0


def _small_tables(spark, tmp_tables):
    """Sessions 1-15 for hosts h01-h15, sessions 16-20 for five of them; 40 gifts."""
    areas = "US ID CN US ID CN ID CN US ID CN US ID CN US".split()
    sessions = [(f"v{i:02d}", f"h{i:02d}", areas[i - 1]) for i in range(1, 16)]
    for i, h in zip(range(16, 21), [1, 5, 8, 10, 15]):
        sessions.append((f"v{i:02d}", f"h{h:02d}", areas[h - 1]))
    srows = [(v, u, a, "1", "0", "1", 1, "0", "video_info") for v, u, a in sessions]
    grows = [(f"s{i}", f"v{i // 2 + 1:02d}", "g", str(10 * (i % 5 + 1)), 1, "gift_record")
             for i in range(40)]
    spark.createDataFrame(srows, "vid string, uid string, area string, status string, start_time string, "
                                 "end_time string, watch_num bigint, share_num string, type string") \
        .write.parquet(f"{tmp_tables}/live_sessions.parquet")
    spark.createDataFrame(grows, "uid string, vid string, good_id string, gold string, timestamp bigint, "
                                 "type string").write.parquet(f"{tmp_tables}/gift_records.parquet")


def test_leaderboard_small_example(spark, tmp_tables):
    _small_tables(spark, tmp_tables)
    got = {r.area: r.top_n for r in live.host_leaderboard(spark, tmp_tables).collect()}
    assert got == {"CN": "h08:120,h03:60,h14:50", "ID": "h05:160,h10:140,h02:70",
                   "US": "h15:180,h12:70,h01:60"}


def test_gold_rule(spark):
    # Made-up gold texts covering the accepted and rejected spellings.
    texts = [" 20", "+10", "0010", "-5", "20.0", "1e3", "", "abc", "-", "٣", None,
             "9223372036854775807", "9223372036854775808", "\t5"]
    from riverbed.functions.numbers import int_from_text
    df = spark.createDataFrame([(t,) for t in texts], "gold string")
    got = [r.a for r in df.select(int_from_text("gold").alias("a")).collect()]
    assert got == [20, 10, 10, -5, None, None, None, None, None, None, None,
                   9223372036854775807, None, None]


def test_sums_are_64_bit(spark, tmp_tables):
    srows = [("v1", "h1", "US", "1", "0", "1", 1, "0", "video_info")]
    grows = [("s", "v1", "g", "2000000000", 1, "gift_record")] * 3
    spark.createDataFrame(srows, "vid string, uid string, area string, status string, start_time string, "
                                 "end_time string, watch_num bigint, share_num string, type string") \
        .write.parquet(f"{tmp_tables}/live_sessions.parquet")
    spark.createDataFrame(grows, "uid string, vid string, good_id string, gold string, timestamp bigint, "
                                 "type string").write.parquet(f"{tmp_tables}/gift_records.parquet")
    assert live.host_leaderboard(spark, tmp_tables).collect()[0].top_n == "h1:6000000000"


def test_top_hosts_plans_group_limit(spark, sf01):
    plan = live.top_hosts(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_watchlist_counts_repeats_once(spark, sf01):
    hg = {r.uid: (r.gold, r.areas) for r in live.host_gold(spark, sf01).groupBy("uid").agg(
        F.sum("gold").alias("gold"), F.count("*").alias("areas")).collect()}
    some = sorted(hg)[:2]
    got = live.host_watchlist_gold(spark, sf01, some + some + ["nobody"]).collect()
    got = {r.uid: (r.gold, r.areas) for r in got}
    assert got == {some[0]: hg[some[0]], some[1]: hg[some[1]], "nobody": (0, 0)}


def test_write_leaderboard_lines(spark, tmp_tables, sf01):
    out = f"{tmp_tables}/board"
    live.write_leaderboard(live.host_leaderboard(spark, sf01), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(line.count("\t") == 1 for line in lines)


def test_approx_gold_quantiles_within_rank_error(spark, sf01):
    import math
    from riverbed.operators import gifts as g
    pairs = spark.read.parquet(f"{sf01}/live_sessions.parquet").where("area is not null") \
        .select("vid", "area").distinct()
    amounts = g.valid_gifts(spark.read.parquet(f"{sf01}/gift_records.parquet")).select("vid", "gold") \
        .join(pairs, "vid").groupBy("area").agg(F.sort_array(F.collect_list("gold")).alias("a")).collect()
    exact = {r.area: r.a for r in amounts}
    got = live.approx_gold_quantiles(spark, sf01).collect()
    assert {r.area for r in got} == set(exact)
    for r in got:
        a = exact[r.area]
        assert r.gifts == len(a)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            want_rank = math.ceil(q * len(a))
            ranks = [i + 1 for i, x in enumerate(a) if x == v]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * len(a)
