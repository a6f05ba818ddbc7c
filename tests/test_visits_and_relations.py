"""Visits, related hosts, reconciliation and dimension checks against plain loops and hand-made cases."""

import json
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from riverbed.plans import changes, live, logs, routing
from riverbed.sources.tables import table_path

CHANGE = "seq bigint, topic string, value string, captured_at timestamp"


def test_device_visits_equal_a_plain_loop(spark, sf01):
    views = defaultdict(list)
    for r in logs._clean(spark, sf01).where("NOT is_start AND ts_ms IS NOT NULL").select("mid", "ts_ms", "seq", "page_id").collect():
        views[r.mid].append((r.ts_ms, r.seq, r.page_id))
    want = set()
    for mid, rows in views.items():
        rows.sort(key=lambda v: v[:2])
        visits = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - visits[-1][-1][0] > 1_800_000:
                visits.append([])
            visits[-1].append(row)
        want |= {(mid, k, v[0][0], v[-1][0], len(v), v[0][2], v[-1][2]) for k, v in enumerate(visits, 1)}
    assert {tuple(r) for r in logs.device_visits(spark, sf01).collect()} == want


def test_visits_end_after_the_gap_only(spark, tmp_path):
    gap, at = 1_800_000, 1_780_000_000_000
    times = [at, at + gap, at + 2 * gap + 1, -5, at + 2 * gap + 1, 9_000_000_000_000_000_000, -9_000_000_000_000_000_000]
    lines = [(i, json.dumps({"common": {"mid": "a"}, "page": {"page_id": f"p{i}"}, "ts": t})) for i, t in enumerate(times)]
    spark.createDataFrame(lines, "seq bigint, value string").selectExpr("*", "current_timestamp() AS arrived_at") \
        .write.parquet(table_path(str(tmp_path), "base_log"))
    found = [(r.visit, r.page_views, r.entry_page, r.exit_page) for r in logs.device_visits(spark, str(tmp_path)).orderBy("visit").collect()]
    assert found == [(1, 1, "p6", "p6"), (2, 1, "p3", "p3"), (3, 2, "p0", "p1"), (4, 2, "p2", "p4"), (5, 1, "p5", "p5")]


@pytest.mark.parametrize("split", [1000, 2])
def test_related_hosts_equal_all_pairs(spark, sf0001, split):
    sessions, senders = defaultdict(set), defaultdict(set)
    for r in live._sessions(spark, sf0001).collect():
        sessions[r.vid].add(r.uid)
    for r in live._gifts(spark, sf0001).where("vid IS NOT NULL").collect():
        for host in sessions.get(r.vid, ()):
            senders[host].add(r.uid)
    want = set()
    for a, own in senders.items():
        others = [(-Fraction(len(own & s), len(own | s)), b) for b, s in senders.items() if b != a and own & s]
        want |= {(a, k, b, len(own & senders[b]), float(-overlap)) for k, (overlap, b) in enumerate(sorted(others)[:10], 1)}
    assert want and {tuple(r) for r in live.related_hosts(spark, sf0001, split=split).collect()} == want


def test_related_hosts_spread_their_pairs(spark, tmp_path, monkeypatch):
    """Made-up sender "fan" supports 40 hosts, so 800 pairs need 9 tasks.  A gift without a sender counts as one more sender."""
    monkeypatch.setattr(live, "PAIRS_PER_TASK", 100)
    hosts = [f"h{i:02d}" for i in range(40)]
    sessions = [(f"v{h}", h) for h in [*hosts, "h00", "alone"]] + [(None, "h01")]
    gifts = [(f"v{h}", "fan") for h in [*hosts, "h00"]] + [("vh00", None), ("vh01", None), ("vh02", "b"), ("vh03", "b"), ("valone", "c"), (None, "fan")]
    spark.createDataFrame(sessions, "vid string, uid string").write.parquet(table_path(str(tmp_path), "live_sessions"))
    spark.createDataFrame(gifts, "vid string, uid string").write.parquet(table_path(str(tmp_path), "gift_records"))
    related = live.related_hosts(spark, str(tmp_path), count=2)
    found = {(r.uid, r.rank): (r.related_uid, r.common, r.overlap) for r in related.collect()}
    assert len(found) == 80
    assert found["h00", 1] == ("h04", 1, 0.5) and found["h00", 2] == ("h05", 1, 0.5)
    assert found["h03", 1] == ("h02", 2, 1.0) and found["h02", 1] == ("h03", 2, 1.0)
    assert found["h39", 1] == ("h04", 1, 1.0) and found["h04", 1] == ("h05", 1, 1.0)
    assert "hashpartitioning(a" in (plan := related._jdf.queryExecution().executedPlan().toString()) and ", 9), REPARTITION_BY_NUM" in plan


def shop(spark, folder, rows, rules=()):
    """Write made-up changes (table, op, before, after) and routing rules as tables below ``folder``."""
    records = [(i, f"s.shop.{t}", json.dumps({"before": b, "after": a, "op": op, "ts_ms": 1000 + i}, default=float), None)
               for i, (t, op, b, a) in enumerate(rows, 1)]
    spark.createDataFrame(records, CHANGE).write.parquet(table_path(folder, "db_changes"))
    records = [(i, "s.realtime_config.table_process", json.dumps({"before": None, "after": r, "op": "r", "ts_ms": 1})) for i, r in enumerate(rules, 1)]
    spark.createDataFrame(records, "seq bigint, topic string, value string").write.parquet(table_path(folder, "rule_changes"))
    return folder


def test_payment_reconciliation_tells_each_finding(spark, tmp_path):
    def order(key, status, amount):
        return "order_info", "c", None, {"id": key, "order_status": status, "total_amount": amount}

    def payment(key, order_id, amount):
        return "payment_info", "c", None, {"id": key, "order_id": order_id, "total_amount": amount}

    rows = [order(1, "1002", 10.5), payment(1, 1, 10), payment(2, 1, 0.5),  # agrees
            order(2, "1002", 5), order(3, "1001", 5), payment(3, 3, 5), order(4, None, 5), payment(4, 4, 5),
            order(5, "1002", 5), payment(5, 5, 6), order(6, "1002", None), payment(6, 6, 1), order(7, "1002", None), payment(7, 7, None),
            payment(8, 99, 1), payment(9, None, 1), payment(10, None, 2), order(8, "1001", 5)]
    found = changes.payment_reconciliation(spark, shop(spark, str(tmp_path), rows)).collect()
    assert {(r.order_id, r.finding, r.order_status, r.order_amount, r.paid_amount, r.payments) for r in found} == {
        (2, "missing_payment", "1002", Decimal(5), None, 0), (3, "wrong_status", "1001", Decimal(5), Decimal(5), 1),
        (4, "wrong_status", None, Decimal(5), Decimal(5), 1), (5, "amount_differs", "1002", Decimal(5), Decimal(6), 1),
        (6, "amount_differs", "1002", None, Decimal(1), 1), (99, "missing_order", None, None, Decimal(1), 1),
        (None, "missing_order", None, None, Decimal(3), 2)}


USER_RULES = [{"source_table": "user", "operate_type": kind, "sink_type": "hbase", "sink_table": "dim_user", "sink_columns": "id,name,level",
               "sink_pk": "id", "sink_extend": None} for kind in ("insert", "read")]


def test_drift_finds_deleted_and_stale_rows(spark, tmp_path):
    """No rule routes updates or deletes, so the dimension keeps the first version of each row."""
    ann, bob, eve, joe = ({"id": i, "name": n, "level": 1, "age": 5} for i, n in enumerate(["ann", "bob", "eve", "joe"]))
    rows = [("user", "c", None, ann), ("user", "c", None, bob), ("user", "c", None, eve), ("user", "r", None, joe),
            ("user", "u", bob, bob | {"name": None, "level": 2}), ("user", "d", eve, None), ("user", "u", joe, joe | {"age": 6, "level": 1.0})]
    found = routing.dimension_drift(spark, shop(spark, str(tmp_path), rows, USER_RULES)).collect()
    assert {tuple(r) for r in found} == {("dim_user", "1", "stale", "level,name", 2, 5), ("dim_user", "2", "deleted", None, 3, None)}


def test_history_ends_in_the_current_rows(spark, sf01):
    history = defaultdict(list)
    for r in routing.dimension_history(spark, sf01).orderBy("version").collect():
        history[r.sink_table, r.pk].append(r)
    for versions in history.values():
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert [v.seq for v in versions] == sorted(v.seq for v in versions)
        assert [v.valid_to_ms for v in versions] == [v.valid_from_ms for v in versions[1:]] + [None]
        assert [v.is_current for v in versions] == [False] * (len(versions) - 1) + [True]
    assert any(len(v) > 1 for v in history.values())
    assert {(*k, v[-1].row, v[-1].seq) for k, v in history.items()} == {tuple(r) for r in routing.dimension_upsert(spark, sf01).collect()}
