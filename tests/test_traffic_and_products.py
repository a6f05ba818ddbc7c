"""Traffic, funnel, running sessions and product figures against plain loops, on rows made up for the test."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from riverbed.plans import live, logs, traffic

DAY_MS = 86_400_000
FIRST = 1_780_272_000_000  # 2026-06-01


def _write_log(spark, tables, lines):
    rows = [(i, json.dumps(line)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "seq long, value string").selectExpr("*", "timestamp'2026-06-09 00:00:00' AS arrived_at") \
        .write.parquet(f"{tables}/base_log.parquet")


def test_traffic_of_each_level(spark, tmp_tables):
    random.seed(4)
    seen = []
    for _ in range(120):
        common = {"mid": f"m{random.randrange(9)}", "is_new": random.choice(["1", "0", 1, None])}
        common |= {key: value for key in ("ch", "ar", "vc") if (value := random.choice(["a", "b", None, 7, "absent"])) != "absent"}
        line = {"common": common, "ts": FIRST + random.randrange(2) * DAY_MS}
        line |= random.choice([{"start": {"entry": "icon"}}, {"page": {"page_id": "p", "during_time": random.choice([5, "5", 2.5])}}, {}])
        seen.append(line)
    _write_log(spark, tmp_tables, seen)
    names, claimed, want = ("channel", "region", "version"), set(), defaultdict(lambda: [set(), 0, 0, 0, None])
    for line in seen:
        common = line["common"]
        new = common["is_new"] == 1 or (common["is_new"] == "1" and common["mid"] not in claimed)
        if common["is_new"] == "1":
            claimed.add(common["mid"])
        values = {n: common.get(k) if isinstance(common.get(k), str) else None for n, k in zip(names, ("ch", "ar", "vc"))}
        during = line.get("page", {}).get("during_time")
        for size in range(4):
            for level in combinations(names, size):
                day = dt.date(2026, 6, 1) + dt.timedelta((line["ts"] - FIRST) // DAY_MS)
                row = want[(day, ",".join(level), *[values[n] if n in level else None for n in names])]
                row[0].add(common["mid"])
                row[1 if "start" in line else 2] += 1
                row[3] += new
                if isinstance(during, int):
                    row[4] = (row[4] or 0) + during
    got = [tuple(r) for r in traffic.visitor_traffic_report(spark, tmp_tables).collect()]
    assert len(got) == len(want)
    assert {r[:5]: r[5:] for r in got} == {k: (len(v[0]), *v[1:]) for k, v in want.items()}


def test_traffic_totals_match_the_daily_reports(spark, sf01):
    total = {r.day: r for r in traffic.visitor_traffic_report(spark, sf01).where("level = ''").collect()}
    assert {d: (r.devices, r.starts, r.page_views) for d, r in total.items()} == {
        r.day: (r.devices, r.start_events, r.page_events) for r in logs.daily_active_devices(spark, sf01).collect()}
    assert {d: r.new_devices for d, r in total.items() if r.new_devices} == {
        r.day: r.new_devices for r in logs.daily_new_devices(spark, sf01).collect()}


def test_furthest_steps_match_all_ways(spark):
    random.seed(8)
    pages, within = ("a", "b", "c", "d"), 10
    views = [(f"m{random.randrange(40)}", random.choice([*pages, "x", None]), random.randrange(-25, 60)) for _ in range(600)]
    views += [("none", "b", 1), ("timeless", "a", None), ("edge", "a", 5), ("edge", "b", 15), ("late", "a", 5), ("late", "b", 16)]
    want = {}
    for mid in {v[0] for v in views}:
        at = [sorted({t for m, p, t in views if m == mid and p == page and t is not None}) for page in pages]
        ways = [(t, t) for t in at[0]]
        for k in range(1, len(pages) + 1):
            if ways:
                want[mid] = (k, min(end - start for start, end in ways))
            if k < len(pages):
                ways = {(start, t) for start, end in ways for t in at[k] if t > end and t - start <= within}
    got = traffic.furthest_steps(spark.createDataFrame(views + views[:50], "mid string, page_id string, ts_ms long"), pages, within)
    assert {r.mid: (r.steps, r.span_ms) for r in got.collect()} == want
    assert want["edge"] == (2, 10) and want["late"] == (1, 0)


def test_peak_live_sessions(spark, tmp_tables):
    random.seed(5)
    rows = []
    for i in range(400):
        start = FIRST // 1000 + random.randrange(0, 4 * 86400, 600)
        rows.append((f"v{i}", random.choice(["US", "us", None]), str(start), str(start + random.randrange(-600, 90000, 600))))
    rows += [("odd1", "US", "", "5"), ("odd2", "US", None, "5"), ("odd3", "US", "x", "5"), ("odd4", "US", "9" * 18, "9" * 18), *rows[:20]]
    spark.createDataFrame(rows, "vid string, area string, start_time string, end_time string").write.parquet(f"{tmp_tables}/live_sessions.parquet")
    timed = {(v, a, int(s), int(e)) for v, a, s, e in rows if s and s.isdigit() and int(e) > int(s)}
    want = {}
    for _, area, start, _ in timed:
        running = sum(a == area and s <= start < e for _, a, s, e in timed)
        day = dt.datetime.fromtimestamp(start, dt.timezone.utc).date()
        want[area, day] = max(want.get((area, day), (0, 0)), (running, -start))
    got = {(r.area, r.day): (r.peak, -r.peak_s) for r in live.peak_live_sessions(spark, tmp_tables).collect()}
    assert got == want
