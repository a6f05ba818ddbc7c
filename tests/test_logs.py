import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.plans import logs, logs_sql
from tests.helpers import assert_same

CASES = [
    ("dirty_log_lines", logs.dirty_log_lines, logs_sql.DIRTY_LOG_LINES_SQL),
    ("new_visitor_flags", logs.new_visitor_flags, logs_sql.NEW_VISITOR_FLAGS_SQL),
    ("start_log_rows", logs.start_log_rows, logs_sql.START_LOG_ROWS_SQL),
    ("page_log_rows", logs.page_log_rows, logs_sql.PAGE_LOG_ROWS_SQL),
    ("display_log_rows", logs.display_log_rows, logs_sql.DISPLAY_LOG_ROWS_SQL),
    ("refine_behaviour_log", logs.refine_behaviour_log, logs_sql.REFINE_BEHAVIOUR_LOG_SQL),
    ("duplicate_log_payloads", logs.duplicate_log_payloads, logs_sql.DUPLICATE_LOG_PAYLOADS_SQL),
    ("daily_active_devices", logs.daily_active_devices, logs_sql.DAILY_ACTIVE_DEVICES_SQL),
    ("daily_new_devices", logs.daily_new_devices, logs_sql.DAILY_NEW_DEVICES_SQL),
    ("page_view_counts", logs.page_view_counts, logs_sql.PAGE_VIEW_COUNTS_SQL),
    ("display_item_counts", logs.display_item_counts, logs_sql.DISPLAY_ITEM_COUNTS_SQL),
    ("start_entry_counts", logs.start_entry_counts, logs_sql.START_ENTRY_COUNTS_SQL),
    ("bounce_visits", logs.bounce_visits, logs_sql.BOUNCE_VISITS_SQL),
    ("late_log_lines", logs.late_log_lines, logs_sql.LATE_LOG_LINES_SQL),
    ("json_field_inventory", logs.json_field_inventory, logs_sql.JSON_FIELD_INVENTORY_SQL),
    ("new_visitor_claim_audit", logs.new_visitor_claim_audit, logs_sql.NEW_VISITOR_CLAIM_AUDIT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert assert_same(fn(spark, sf01), sf01, sql) > 0


def _lines_table(spark, tmp_tables, values):
    rows = [(i + 1, v, "2026-06-01 00:00:00") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq bigint, value string, arrived_at string")
    df.withColumn("arrived_at", F.to_timestamp("arrived_at")).write.parquet(f"{tmp_tables}/base_log.parquet")


# Made-up behaviour-log lines covering each class of line.
EXAMPLE = [
    '{"common":{"mid":"a","is_new":"0"},"page":{"page_id":"home"}}',
    '{"common":{"mid":"a","is_new":"1"},"start":{"entry":"icon"}}',
    '{"common":{"mid":"a","is_new":"1"},"page":{"page_id":"list"},'
    '"displays":[{"item":"1"},{"item":"2","page_id":"stale"}]}',
    '{"common":{"mid":"b","is_new":"1"},"start":{},"displays":[{"item":"9"}]}',
    '{"common":{"mid":"b","is_new":"1"},"start":"","displays":[]}',
    '{"common":{"mid":"c"},"extra":{"n":1}}',
    '{bad',
    '{}',
    '{"common":{"mid":"d","is_new":"1"},"displays":[{"item":"3"}]}',
    '{"common":{"mid":"d","is_new":"1"},"page":{"page_id":"home"},"displays":5}',
    '{"common":{"mid":"d","is_new":"1"},"page":{"page_id":"home"}}',
    '{"common":{"mid":"e","is_new":1},"page":{"page_id":"x"}}',
    '{"common":{"mid":"e"},"page":{"page_id":"x"}} trailing',
    '',
    'null',
]


def test_refinement_example(spark, tmp_tables):
    _lines_table(spark, tmp_tables, EXAMPLE)
    rows = {(r.stream, r.seq, r.pos): (r.mid, r.is_new, r.page_id, r.reason)
            for r in logs.refine_behaviour_log(spark, tmp_tables).collect()}
    assert rows == {
        ("page", 1, 0): ("a", "0", "home", None),
        ("start", 2, 0): ("a", "1", None, None),
        ("page", 3, 0): ("a", "0", "list", None),
        ("display", 3, 1): (None, None, "list", None),
        ("display", 3, 2): (None, None, "list", None),
        ("start", 4, 0): ("b", "1", None, None),
        ("page", 5, 0): ("b", "0", None, None),
        ("page", 6, 0): ("c", None, None, None),
        ("dirty", 7, 0): (None, None, None, "not_object"),
        ("dirty", 8, 0): (None, None, None, "missing_mid"),
        ("dirty", 9, 0): (None, None, None, "missing_page"),
        ("dirty", 10, 0): (None, None, None, "bad_displays"),
        ("page", 11, 0): ("d", "1", "home", None),
        ("page", 12, 0): ("e", "1", "x", None),
        ("dirty", 13, 0): (None, None, None, "not_object"),
        ("dirty", 14, 0): (None, None, None, "not_object"),
        ("dirty", 15, 0): (None, None, None, "not_object"),
    }


def test_refine_job_writes_every_line(spark, tmp_tables):
    import json
    _lines_table(spark, tmp_tables, EXAMPLE)
    out = f"{tmp_tables}/refined"
    logs.refine_logs(spark.read.parquet(f"{tmp_tables}/base_log.parquet"), out)
    got = {s: [r.value for r in spark.read.text(f"{out}/stream={s}").collect()]
           for s in ("dirty", "start", "page", "display")}
    assert len(got["dirty"]) + len(got["start"]) + len(got["page"]) == len(EXAMPLE)
    assert "{bad" in got["dirty"]
    page3 = [json.loads(v) for v in got["page"] if '"list"' in v][0]
    assert page3["common"] == {"mid": "a", "is_new": "0"} and len(page3["displays"]) == 2
    assert any(json.loads(v).get("extra") == {"n": 1} for v in got["page"])
    assert sorted(json.loads(v)["page_id"] for v in got["display"]) == ["list", "list"]


def test_flag_rule_is_claim_order_not_first_event(spark, tmp_tables):
    vals = ['{"common":{"mid":"m","is_new":"%s"}}' % f for f in ("0", "1", "1")]
    _lines_table(spark, tmp_tables, vals)
    got = [r.is_new for r in logs.new_visitor_flags(spark, tmp_tables).orderBy("seq").collect()]
    assert got == ["0", "1", "0"]


def test_flags_are_idempotent(spark, sf01):
    flags = logs.new_visitor_flags(spark, sf01)
    per_mid = flags.where(F.col("is_new") == "1").groupBy("mid").count()
    assert per_mid.where(F.col("count") > 1).count() == 0
    again = flags.where((F.col("is_new") == "1") & (F.col("is_new_in") != "1")).count()
    assert again == 0


def test_page_rank_against_dense_solve(spark, sf01):
    import pandas as pd
    got = logs.page_transition_rank(spark, sf01).toPandas().set_index("page_id")
    c = logs._clean(spark, sf01).where(~F.col("is_start"))
    e = (c.select("page_id", "last_page_id").where(F.col("page_id").isNotNull()
                                                  & F.col("last_page_id").isNotNull())
         .groupBy("last_page_id", "page_id").count().toPandas())
    nodes = sorted(set(e.last_page_id) | set(e.page_id))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in zip(e.last_page_id, e.page_id, e["count"]):
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    want = pd.Series(r, index=nodes)
    assert set(got.index) == set(nodes)
    assert np.allclose(got.loc[nodes, "rank"].to_numpy(), want.to_numpy(), atol=1e-10)
    assert abs(got["rank"].sum() - 1) < 1e-9


def test_approx_daily_devices_within_error(spark, sf01):
    exact = {r.day: r.devices for r in logs.daily_active_devices(spark, sf01).collect()}
    total = logs._clean(spark, sf01).select("mid").distinct().count()
    est = {r.day: r.devices_est for r in logs.approx_daily_devices(spark, sf01).collect()}
    assert set(est) == set(exact) | {None}
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.03 * n
    assert abs(est[None] - total) <= 0.03 * total


def test_odd_tables_match(spark):
    import os
    from tests.conftest import DATA_ROOT
    odd = os.path.join(DATA_ROOT, "..", "odd") if not os.path.isdir(os.path.join(DATA_ROOT, "odd")) \
        else os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for _, fn, sql in CASES:
        assert_same(fn(spark, odd), odd, sql)


def test_dirty_claim_does_not_count(spark, tmp_tables):
    # A quarantined line that claims is_new = "1" must not use up the device's first claim.
    vals = ['{"common":{"mid":"z","is_new":"1"},"displays":5}',
            '{"common":{"mid":"z","is_new":"1"}}',
            '{"common":{"mid":"z","is_new":"1"}}']
    _lines_table(spark, tmp_tables, vals)
    got = {(r.stream, r.seq): (r.is_new, r.reason)
           for r in logs.refine_behaviour_log(spark, tmp_tables).collect()}
    assert got == {("dirty", 1): (None, "bad_displays"), ("page", 2): ("1", None), ("page", 3): ("0", None)}
    flags = [r.is_new for r in logs.new_visitor_flags(spark, tmp_tables).orderBy("seq").collect()]
    assert flags == ["1", "0"]
