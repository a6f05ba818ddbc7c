"""The rule feed, published messages and paid order lines as streams with restarts.  All records are made up."""

import json
from decimal import Decimal

import pytest

from riverbed.sources.topics import append_to_topic, read_topic_stream
from riverbed.streaming import jobs, messages, rule_feed

RECORD = "seq bigint, topic string, value string"
LINE = "seq bigint, value string, arrived_at timestamp"
ONCE = {"availableNow": True}


def change(seq, table, after, op="c", before=None, database="shop"):
    return seq, f"s.{database}.{table}", json.dumps({"before": before, "after": after, "op": op, "ts_ms": seq})


def rule(seq, table, op="c", sink="kafka"):
    fields = {"sourceTable": table, "operateType": "insert", "sinkType": sink, "sinkTable": f"t_{table}", "sinkColumns": "id"}
    return change(seq, "table_process", None if op == "d" else fields, op, fields if op == "d" else None, "realtime_config")


def test_rule_feed_has_no_gap_and_no_overlap(spark, tmp_path):
    topic, out, reads = str(tmp_path / "rules"), str(tmp_path / "out"), []

    def rule_table():
        reads.append(1)
        fields = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]
        return spark.createDataFrame([(2, "a", "insert", "kafka", "t_a", "id", "id", "")], ["seq", *fields]), 3

    def run(*rows):
        append_to_topic(spark.createDataFrame(rows, RECORD), topic)
        rule_feed.follow_rules(rule_table, read_topic_stream(spark, topic, RECORD), out, str(tmp_path / "ck"), ONCE).awaitTermination()
        return sorted((r.seq, r.type, r.source_table) for r in rule_feed.read_feed(spark, out).collect())

    assert run(rule(1, "gone"), rule(2, "a"), rule(3, "gone", "d"), rule(4, "b")) == [(2, "read", "a"), (4, "insert", "b")]
    found = run(rule(4, "b"), rule(5, "a", "d"), change(6, "other", {}, database="realtime_config"))
    assert found == [(2, "read", "a"), (4, "insert", "b"), (5, "delete", "a")]
    assert reads == [1]


def test_paid_lines_meet_in_any_order_and_once(spark, tmp_path):
    topic, out = str(tmp_path / "changes"), str(tmp_path / "out")

    def payment(seq, order):
        return change(seq, "payment_info", {"id": seq, "order_id": order, "user_id": 7, "payment_type": "1101"})

    def line(seq, order, number="3"):
        return change(seq, "order_detail", {"id": seq, "order_id": order, "sku_id": 5, "order_price": 9.99, "sku_num": number})

    for rows in ([payment(1, 10), line(2, 11), line(3, None), payment(4, None)], [line(5, 10, "3\n"), payment(6, 11), payment(1, 10)],
                 [line(7, 10), line(5, 10), change(8, "payment_info", {"id": 1, "order_id": 11}, "u")]):
        append_to_topic(spark.createDataFrame(rows, RECORD), topic)
        jobs.paid_order_lines(read_topic_stream(spark, topic, RECORD), "shop", out, str(tmp_path / "ck"), ONCE).awaitTermination()
    price = Decimal("9.99")
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == {
        (1, 5, 10, 1, 7, "1101", 5, 5, price, None), (1, 7, 10, 1, 7, "1101", 7, 5, price, 3), (6, 2, 11, 6, 7, "1101", 2, 5, price, 3)}
    assert spark.read.parquet(out).count() == 3


@pytest.fixture()
def published(spark, tmp_path):
    log = [{"common": {"mid": "a", "is_new": "1", "x": 1}, "start": {"entry": "icon"}, "other": [1]},
           {"common": {"mid": "a", "is_new": "1"}, "page": {"page_id": "home"}, "displays": [{"item": 1, "page_id": "old"}, 5, {"item": 2}]},
           {"page": {"page_id": "no device"}}]
    rows = [(i, json.dumps(line), None) for i, line in enumerate(log, 1)]
    changes = [change(1, "user", {"id": 1, "money": 1}), (2, "s.shop.user", '{"after":{"m":12345678901234567890.25},"op":"u"}'), (3, "s.shop.user", None),
               change(4, "log", {}, database="ops")]
    topics = [str(tmp_path / "log"), str(tmp_path / "changes")]
    for k in range(2):  # everything is delivered in the first run, the second has nothing new but a redelivered change
        append_to_topic(spark.createDataFrame(rows if k == 0 else [], LINE), topics[0])
        append_to_topic(spark.createDataFrame(changes if k == 0 else changes[:1], RECORD), topics[1])
        for query in messages.publish(read_topic_stream(spark, topics[0], LINE), read_topic_stream(spark, topics[1], RECORD), str(tmp_path / "out"),
                                      str(tmp_path / "ck"), trigger=ONCE):
            query.awaitTermination()
    return messages.read_messages(spark, str(tmp_path / "out")).collect()


def test_each_message_is_published_once_to_its_topic(published):
    found = {(m.topic, m.seq, m.pos): json.loads(m.value, parse_float=Decimal) for m in published}
    assert len(found) == len(published) and {m.key for m in published} == {"1-0", "2-0", "2-1", "2-3"}
    assert found == {
        ("dwd_start_log", 1, 0): {"common": {"mid": "a", "is_new": "1", "x": 1}, "start": {"entry": "icon"}, "other": [1]},
        ("dwd_page_log", 2, 0): {"common": {"mid": "a", "is_new": "0"}, "page": {"page_id": "home"},
                                 "displays": [{"item": 1, "page_id": "old"}, 5, {"item": 2}]},
        ("dwd_display_log", 2, 1): {"item": 1, "page_id": "home"}, ("dwd_display_log", 2, 3): {"item": 2, "page_id": "home"},
        ("ods_base_db", 1, 0): {"database": "shop", "tableName": "user", "before": {}, "after": {"id": 1, "money": 1}, "type": "insert"},
        ("ods_base_db", 2, 0): {"database": "shop", "tableName": "user", "before": {}, "after": {"m": Decimal("12345678901234567890.25")}, "type": "update"}}
