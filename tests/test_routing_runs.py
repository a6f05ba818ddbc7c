"""Routing over several runs and micro-batches: nothing is lost, repeated or forgotten."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from riverbed.operators import changes as c
from riverbed.operators import routing as rt
from riverbed.plans import routing
from riverbed.sources import keyed
from riverbed.sources.topics import append_to_topic, read_topic_stream
from riverbed.streaming import routing as streams

RECORD = "seq bigint, topic string, value string"


def record(seq, table, after, ts=None):
    return seq, f"s.{table}", json.dumps({"before": None, "after": after, "op": "c", "ts_ms": ts or 1000 + seq})


def rule(seq, table, sink, name, ts=None):
    """A made-up routing rule."""
    return record(seq, "realtime_config.table_process",
                  {"source_table": table, "operate_type": "insert", "sink_type": sink, "sink_table": name,
                   "sink_columns": "id,v", "sink_pk": "id", "sink_extend": None}, ts)


RULES = [rule(1, "u", "hbase", "dim_runs_u"), rule(2, "f", "kafka", "007")]


def changes(*rows):
    return [record(seq, f"shop.{table}", {"id": key, "v": seq}) for seq, table, key in rows]


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_runs_add_to_the_dimensions(spark, tmp_path):
    out, database = str(tmp_path / "out"), f"runs_{uuid.uuid4().hex[:8]}"
    rule_records = rt.rule_records(c.envelopes(spark.createDataFrame(RULES, RECORD)))
    for rows in [(11, "u", 1), (12, "u", 2)], [(13, "u", 3), (14, "u", 1), (15, "f", 1)]:
        routing.route_database(spark, c.envelopes(spark.createDataFrame(changes(*rows), RECORD), "shop"), rule_records, out, database)
    state = {r.pk: r.last_seq for r in keyed.read(spark, f"{out}/dimensions").collect()}
    assert state == {"1": 14, "2": 12, "3": 13}
    assert {(r.id, r.v) for r in spark.table(f"{database}.dim_runs_u").collect()} == {("1", "14"), ("2", "12"), ("3", "13")}
    assert [r.topic for r in routing.read_topics(spark, f"{out}/facts").collect()] == ["007"]


def test_only_buckets_with_changed_keys_are_rewritten(spark, tmp_path):
    root, database = str(tmp_path / "dims"), f"buckets_{uuid.uuid4().hex[:8]}"
    schemas = spark.createDataFrame([("dim_a", "id,v", "id", "x'); DROP"), ("dim b", "id", "id", "")], "sink_table string, columns string, pk string, extend string")
    rows = [(i, "dim_a", str(i), json.dumps({"id": i, "v": f"it's {i}"})) for i in range(40)] + [(99, "dim_a", None, "{}")]
    schema = "seq bigint, sink_table string, pk string, row string"
    assert len(keyed.upsert(spark.createDataFrame(rows, schema), root, buckets=8)) == 8
    assert keyed.create_views(spark, root, schemas, database) == ["dim_a"]
    before = files(root)
    again = spark.createDataFrame([(50, "dim_a", "7", '{"id":7,"v":12345678901234567890.25}'), (3, "dim_a", "7", "{}")], schema)
    touched = keyed.upsert(again, root, buckets=16)
    assert len(touched) == 1 and len(files(root) - before) == 1
    assert keyed.create_views(spark, root, schemas, database) == []
    found = {r.id: r.v for r in spark.table(f"{database}.dim_a").collect()}
    assert found == {str(i): f"it's {i}" for i in range(40)} | {"7": "12345678901234567890.25"}
    assert keyed.upsert(spark.createDataFrame([], schema), root) == []


@pytest.fixture()
def feeds(spark, tmp_path):
    """Folder topics for changes and rules, and a function that lands records in them and runs the job until it has caught up."""
    out, topics = str(tmp_path / "out"), [str(tmp_path / "changes"), str(tmp_path / "rules")]

    def run(*landed, catalog=None):
        for topic, rows in zip(topics, landed):
            append_to_topic(spark.createDataFrame(rows, RECORD), topic)
        streams.route_changes(*[read_topic_stream(spark, t, RECORD) for t in topics], out, str(tmp_path / "checkpoint"),
                              catalog=catalog, trigger={"availableNow": True}).awaitTermination()
        return sorted((r.seq, r.output, r.sink_table) for r in streams.read_routed(spark, out).collect())

    run.out = out
    return run


def heartbeat(ts):
    return None, "s.heartbeat", json.dumps({"ts_ms": ts})


def test_micro_batches_route_each_record_once(spark, feeds):
    database = f"once_{uuid.uuid4().hex[:8]}"
    feeds(changes((11, "f", 1)), [*RULES, heartbeat(5000)], catalog=database)  # no dimension rows yet
    feeds(changes((11, "f", 1), (12, "u", 1), (12, "u", 1)), [], catalog=database)  # one delivered again, one twice
    found = feeds(changes((12, "u", 1), (13, "u", 2)), [], catalog=database)
    assert found == [(11, "fact", "007"), (12, "dimension", "dim_runs_u"), (13, "dimension", "dim_runs_u")]
    assert {r.pk: r.last_seq for r in streams.read_dimensions(spark, feeds.out).collect()} == {"1": 12, "2": 13}
    assert {(r.id, r.v) for r in spark.table(f"{database}.dim_runs_u").collect()} == {("1", "12"), ("2", "13")}


def test_changes_wait_for_rules_that_arrive_late(spark, feeds):
    early = changes((11, "u", 1), (12, "f", 1), (600, "u", 2))
    assert feeds(early, []) == []
    assert feeds([], [RULES[0]]) == []  # the rule feed has only reached its first rule
    edit = rule(3, "u", "kafka", "later", ts=1500)
    assert feeds(changes((13, "f", 9)), [RULES[1], edit]) == [(11, "dimension", "dim_runs_u"), (12, "fact", "007"), (13, "fact", "007")]
    found = feeds([], [heartbeat(2000)])
    assert found == [(11, "dimension", "dim_runs_u"), (12, "fact", "007"), (13, "fact", "007"), (600, "fact", "later")]


def test_due_changes_are_picked_in_the_scan_and_not_shuffled(spark, feeds, monkeypatch):
    """Changes without a commit time or a value wait only for the first rule."""
    plans, routed = [], streams.routed

    def watched(changes, rules):
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        return routed(changes, rules)

    monkeypatch.setattr(streams, "routed", watched)
    timeless = 14, "s.shop.f", json.dumps({"before": None, "after": {"id": 1}, "op": "c"})
    assert feeds([*changes((11, "u", 1), (11, "u", 1), (900, "f", 1)), timeless, (15, "s.shop.f", None)], []) == []
    assert feeds([], [*RULES, heartbeat(1500)]) == [(11, "dimension", "dim_runs_u"), (14, "unrouted", None)]
    assert feeds(changes((900, "f", 1)), [heartbeat(3000)]) == [(11, "dimension", "dim_runs_u"), (14, "unrouted", None), (900, "fact", "007")]
    assert "HashAggregate" not in plans[-1] and "LessThan(commit_ms,3000)" in plans[-1]


def test_a_batch_that_failed_half_way_is_repeated_whole(spark, feeds, monkeypatch):
    """The job stops after the dimension rows are merged, before the batch is committed."""
    with monkeypatch.context() as broken:
        broken.setattr(streams, "write_text", lambda *a: (_ for _ in ()).throw(RuntimeError("executor lost")))
        with pytest.raises(Exception, match="executor lost"):
            feeds(changes((11, "u", 1), (12, "f", 1)), [*RULES, heartbeat(5000)])
    assert streams.read_routed(spark, feeds.out).count() == 0
    assert streams.read_dimensions(spark, feeds.out).count() == 1
    assert feeds([], []) == [(11, "dimension", "dim_runs_u"), (12, "fact", "007")]
    assert streams.read_dimensions(spark, feeds.out).select(F.max("last_seq")).first()[0] == 11
