"""Area spellings and device retention, on rows made up for the test."""

import datetime as dt
import json

from riverbed.plans import live, logs


def test_area_code_mismatch(spark, tmp_tables):
    sessions = [("v1", "h1", "US"), ("v2", "h1", "us"), ("v3", "h2", " u S"), ("v3", "h2", " u S"), ("v4", "h3", "xx"),
                ("v5", "h3", None), ("v6", "h4", ""), ("v7", "h4", " "), (None, "h5", "us")]
    spark.createDataFrame([(*s, "0", "1", "2", 1, "1", "t") for s in sessions],
                          "vid string, uid string, area string, status string, start_time string, end_time string, "
                          "watch_num long, share_num string, type string").write.parquet(f"{tmp_tables}/live_sessions.parquet")
    gifts = [("a", "v1", "g", "10"), ("a", "v2", "g", "5"), ("b", "v3", "g", "2"), ("b", "v3", "g", "bad"), ("b", None, "g", "9")]
    spark.createDataFrame([(*g, 1, "t") for g in gifts],
                          "uid string, vid string, good_id string, gold string, timestamp long, type string") \
        .write.parquet(f"{tmp_tables}/gift_records.parquet")
    got = {tuple(r) for r in live.area_code_mismatch(spark, tmp_tables).collect()}
    assert got == {("us", "US", 2, 2, 5, 19), (" u S", "US", 2, 1, 4, 19)}


def test_device_retention(spark, sf01, tmp_tables):
    day, start = 86_400_000, dt.date(2024, 1, 1)
    first = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    seen = [("a", 2), ("a", 0), ("a", 0), ("b", 0), ("c", 1), ("c", 2)]
    rows = [(i, json.dumps({"common": {"mid": m, "is_new": "0"}, "page": {"page_id": "p"}, "ts": first + d * day}))
            for i, (m, d) in enumerate(seen)]
    spark.createDataFrame(rows, "seq long, value string").selectExpr("*", "current_timestamp() AS arrived_at") \
        .write.parquet(f"{tmp_tables}/base_log.parquet")
    got = {tuple(r) for r in logs.device_retention(spark, tmp_tables).collect()}
    assert got == {(start, 0, 2, 2, 1.0), (start, 2, 2, 1, 0.5), (start + dt.timedelta(1), 0, 1, 1, 1.0),
                   (start + dt.timedelta(1), 1, 1, 1, 1.0)}
    per_day = {}
    for r in logs.device_retention(spark, sf01).collect():
        on = r.cohort_day + dt.timedelta(r.days_after)
        per_day[on] = per_day.get(on, 0) + r.active_devices
    assert per_day == {r.day: r.devices for r in logs.daily_active_devices(spark, sf01).collect() if r.day}
