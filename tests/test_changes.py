import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverbed.plans import changes, routing
from tests import reference_changes as ref
from tests.helpers import canonical_json


@pytest.fixture(scope="module")
def routed_ref(sf01):
    return ref.route(sf01)


def test_change_envelope(spark, sf01):
    want = {e["seq"]: (e["database"], e["table_name"], e["type"], e["commit_ms"],
                       ref.canon(e["before"]), ref.canon(e["after"])) for e in ref.envelopes(sf01)}
    got = {r.seq: (r.database, r.table_name, r.type, r.commit_ms, canonical_json(r.before),
                   canonical_json(r.after)) for r in changes.change_envelope(spark, sf01).collect()}
    assert got == want


def test_capture_changes(spark, sf01):
    want = {e["seq"]: (e["table_name"], e["type"], e["row_id"], ref.canon(e["before"]), ref.canon(e["after"]))
            for e in ref.envelopes(sf01, database="shop")}
    got = {r.seq: (r.table_name, r.type, r.row_id, canonical_json(r.before), canonical_json(r.after))
           for r in changes.capture_changes(spark, sf01).collect()}
    assert got == want


def test_long_decimals_keep_digits(spark, sf01):
    got = [r.after for r in changes.change_envelope(spark, sf01).collect() if "12345678901234567890" in r.after]
    raw = [e for e in ref.envelopes(sf01) if "12345678901234567890" in json.dumps(e["after"], default=str)]
    assert len(got) == len(raw)


def test_latest_row_state(spark, sf01):
    last = {}
    for e in ref.envelopes(sf01, database="shop"):
        if e["row_id"] is not None:
            last[(e["table_name"], e["row_id"])] = e
    want = {k: (ref.canon(e["after"]), e["seq"]) for k, e in last.items() if e["type"] != "delete"}
    got = {(r.table_name, r.id): (canonical_json(r.row), r.last_seq)
           for r in changes.latest_row_state(spark, sf01).collect()}
    assert got == want


def test_routing_outputs(spark, sf01, routed_ref):
    got = {r.seq: (r.output, r.sink_table, canonical_json(r.row))
           for r in routing.route_database_changes(spark, sf01).collect()}
    want = {r["seq"]: (r["output"], r["sink_table"], None if r["row"] is None else ref.canon(r["row"]))
            for r in routed_ref}
    assert got == want


def test_matched_and_unrouted(spark, sf01, routed_ref):
    got = {r.seq: (r.rule_version, r.sink_type, r.sink_table) for r in routing.matched_rules(spark, sf01).collect()}
    assert got == {r["seq"]: (r["rule_version"], r["sink_type"], r["sink_table"]) for r in routed_ref}
    got = {r.seq: r.reason for r in routing.unrouted_changes(spark, sf01).collect()}
    assert got == {r["seq"]: r["reason"] for r in routed_ref if r["output"] == "unrouted"}


def test_dimension_rows_and_upsert(spark, sf01, routed_ref):
    dims = [r for r in routed_ref if r["output"] == "dimension"]
    got = {r.seq: (r.sink_table, r.pk, canonical_json(r.row))
           for r in routing.routed_dimension_changes(spark, sf01).collect()}
    assert got == {r["seq"]: (r["sink_table"], r["pk"], ref.canon(r["row"])) for r in dims}
    last = {}
    for r in sorted(dims, key=lambda x: x["seq"]):
        if r["pk"] is not None:
            last[(r["sink_table"], r["pk"])] = r
    got = {(r.sink_table, r.pk): (canonical_json(r.row), r.last_seq)
           for r in routing.dimension_upsert(spark, sf01).collect()}
    assert got == {k: (ref.canon(r["row"]), r["seq"]) for k, r in last.items()}


def test_current_rules(spark, sf01):
    state = ref.replay(ref.rule_records(sf01))
    want = {k: tuple(rule[f] for f in ref.FIELDS) for k, (_, rule) in state.items()}
    got = {(r.source_table, r.operate_type): tuple(r[f] for f in ref.FIELDS)
           for r in routing.current_rules(spark, sf01).collect()}
    assert got == want


def test_write_by_topic(spark, sf01, routed_ref):
    got = Counter((r.seq, r.topic) for r in routing.write_by_topic(spark, sf01).collect())
    want = Counter((r["seq"], r["sink_table"] if r["output"] == "fact" else "dwd_default")
                   for r in routed_ref if r["output"] in ("fact", "unrouted"))
    assert got == want


def test_route_job_writes_outputs(spark, sf01, tmp_path):
    from pyspark.sql import functions as F
    from riverbed.operators import changes as c
    from riverbed.operators import routing as rt
    from riverbed.sources import keyed
    out = str(tmp_path / "routed")
    ch = c.drop_deletes(c.envelopes(spark.read.parquet(f"{sf01}/db_changes.parquet"), "shop"))
    rules = rt.rule_records(c.envelopes(spark.read.parquet(f"{sf01}/rule_changes.parquet")))
    rows = routing.route_database(spark, ch, rules, out, "routed_dimensions").collect()
    facts = routing.read_topics(spark, f"{out}/facts")
    assert facts.count() == sum(r.output == "fact" for r in rows)
    dims = keyed.read(spark, f"{out}/dimensions")
    before = dims.count()
    assert before == routing.dimension_upsert(spark, sf01).count()
    keyed.upsert(routing.routed(ch, rules).where(F.col("output") == "dimension"), f"{out}/dimensions")
    assert keyed.read(spark, f"{out}/dimensions").exceptAll(dims).isEmpty()
    users = dims.where("sink_table = 'dim_user_info'").count()
    assert users and spark.table("routed_dimensions.dim_user_info").where("id IS NOT NULL").count() == users


from riverbed.plans import changes_sql
from tests.helpers import assert_same

SQL_CASES = [
    ("drop_delete_changes", changes.drop_delete_changes, changes_sql.DROP_DELETE_CHANGES_SQL),
    ("table_change_counts", changes.table_change_counts, changes_sql.TABLE_CHANGE_COUNTS_SQL),
    ("user_dimension_history", changes.user_dimension_history, changes_sql.USER_DIMENSION_HISTORY_SQL),
    ("order_status_by_day", changes.order_status_by_day, changes_sql.ORDER_STATUS_BY_DAY_SQL),
    ("rules_snapshot_then_changes", routing.rules_snapshot_then_changes,
     changes_sql.RULES_SNAPSHOT_THEN_CHANGES_SQL),
    ("parsed_rules", routing.parsed_rules, changes_sql.PARSED_RULES_SQL),
    ("current_rules", routing.current_rules, changes_sql.CURRENT_RULES_SQL),
    ("dimension_schemas", routing.dimension_schemas, changes_sql.DIMENSION_SCHEMAS_SQL),
    ("matched_rules", routing.matched_rules, changes_sql.MATCHED_RULES_SQL),
    ("unrouted_changes", routing.unrouted_changes, changes_sql.UNROUTED_CHANGES_SQL),
    ("write_by_topic", routing.write_by_topic, changes_sql.WRITE_BY_TOPIC_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert assert_same(fn(spark, sf01), sf01, sql) > 0


def _rule_table(spark, path, records):
    rows = []
    for seq, op, before, after in records:
        value = json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1000 + seq})
        rows.append((seq, "cfg.realtime_config.table_process", value))
    spark.createDataFrame(rows, "seq bigint, topic string, value string").write.parquet(path)


def test_rule_replay_edge_cases(spark, tmp_tables):
    # Made-up rule-table changes: a snake_case rule, a replaced rule, a key change and a delete.
    a = {"sourceTable": "t1", "operateType": "insert", "sinkType": "kafka", "sinkTable": "f1",
         "sinkColumns": "id", "sinkPk": None, "sinkExtend": None}
    b = {"source_table": " t2 ", "operate_type": "insert", "sink_type": "hbase", "sink_table": "d2",
         "sink_columns": "id, name", "sink_pk": None, "sink_extend": " x "}
    a2 = dict(a, sinkTable="f1b")
    moved = dict(a2, operateType="update")
    _rule_table(spark, f"{tmp_tables}/rule_changes.parquet",
                [(1, "r", None, a), (2, "r", None, b), (3, "u", a, a2), (4, "u", a2, moved),
                 (5, "d", b, None)])
    got = {(r.source_table, r.operate_type): r.sink_table
           for r in routing.current_rules(spark, tmp_tables).collect()}
    assert got == {("t1", "update"): "f1b"}
    parsed = {r.seq: (r.source_table, r.sink_pk, r.sink_extend)
              for r in routing.parsed_rules(spark, tmp_tables).collect()}
    assert parsed[2] == ("t2", "id", "x") and parsed[1][1:] == ("id", "")
    assert 5 not in parsed


def test_envelope_edge_cases(spark, tmp_tables):
    # Made-up change records: each op, an unknown op, a tombstone and a copy.
    recs = [(1, "s.shop.t", '{"before":null,"after":{"id":1,"v":null},"op":"c","ts_ms":5}'),
            (2, "s.shop.t", '{"before":{"id":1},"after":{"id":1,"v":2},"op":"u","ts_ms":6}'),
            (3, "s.shop.t", '{"before":{"id":1},"after":null,"op":"d","ts_ms":7}'),
            (4, "s.shop.t", None),
            (5, "s.shop.t", '{"before":null,"after":{"id":9},"op":"r","ts_ms":8}'),
            (6, "s.shop.t", '{"before":null,"after":{"id":10},"op":"X","ts_ms":9}'),
            (6, "s.shop.t", '{"before":null,"after":{"id":10},"op":"X","ts_ms":9}'),
            (7, "s.shop.t", '{"before":null,"after":{"id":11,"amount":12345678901234567890.12},"op":"c"}')]
    spark.createDataFrame(recs, "seq bigint, topic string, value string") \
        .withColumn("captured_at", F.current_timestamp()).write.parquet(f"{tmp_tables}/db_changes.parquet")
    got = {r.seq: (r.type, r.before, canonical_json(r.after))
           for r in changes.change_envelope(spark, tmp_tables).collect()}
    assert got[1] == ("insert", "{}", canonical_json('{"id":1}'))
    assert got[3][0] == "delete" and got[3][2] == "{}"
    assert got[5][0] == "read" and got[6][0] == "x" and 4 not in got and len(got) == 6
    assert "12345678901234567890.12" in got[7][2]
    kept = {r.seq for r in changes.drop_delete_changes(spark, tmp_tables).collect()}
    assert kept == {1, 2, 5, 6, 7}
