"""Publish the refined behaviour log and captured database changes as JSON messages, one topic per kind.

Each message has a record id that does not change when it is made again: the seq of its source row and,
for a display, its place in the line.  Folder topics hold each message once.  Kafka can repeat messages
after a failure; readers tell them by the id, which is the message key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import behaviour as b
from riverbed.operators import changes as c
from riverbed.sources.topics import file_sink, kafka_writer
from riverbed.streaming.visitors import corrected_lines

LOG_TOPICS = {b.START: "dwd_start_log", b.PAGE: "dwd_page_log", b.DISPLAY: "dwd_display_log"}
CHANGE_TOPIC = "ods_base_db"
MESSAGE = "topic string, key string, value string, seq bigint, pos int"


def _messages(rows: DataFrame) -> DataFrame:
    return rows.select("topic", F.concat_ws("-", "seq", "pos").alias("key"), "value", "seq", "pos")


def log_messages(outputs: DataFrame) -> DataFrame:
    """Messages for the start, page and display rows of the behaviour-log split; dirty lines give none."""
    topic = F.create_map(*[F.lit(x) for pair in LOG_TOPICS.items() for x in pair])[F.col("stream")]
    return _messages(outputs.select(topic.alias("topic"), F.col("record").alias("value"), "seq", "pos").where("topic IS NOT NULL"))


def change_messages(envelopes: DataFrame) -> DataFrame:
    """One message per change envelope.  Row images are embedded as parsed JSON, so that long decimals keep their digits."""
    value = F.to_json(F.struct("database", F.col("table_name").alias("tableName"), F.parse_json("before").alias("before"),
                               F.parse_json("after").alias("after"), "type"))
    return _messages(envelopes.select(F.lit(CHANGE_TOPIC).alias("topic"), value.alias("value"), "seq", F.lit(0).alias("pos")))


def publish(lines: DataFrame, records: DataFrame, topics_root: str, checkpoint_root: str, database: str = "shop",
            kafka: str | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish a stream of log lines and one of change records to their four topics.

    Topics are folders below ``topics_root``, or topics of the brokers ``kafka`` if those are given.
    """
    changes = c.envelopes(records.dropDuplicates(["seq"]), database, dedupe=False)
    queries = []
    for name, messages in ("log", log_messages(b.outputs(corrected_lines(lines)))), ("changes", change_messages(changes)):
        checkpoint = f"{checkpoint_root}/{name}"
        writer = (kafka_writer(messages.select("topic", "key", "value"), kafka, checkpoint) if kafka
                  else file_sink(messages, f"{topics_root}/{name}", checkpoint, ("topic",)))
        queries.append(writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    return queries


def read_messages(spark: SparkSession, topics_root: str) -> DataFrame:
    """The messages of all four folder topics."""
    log, changes = (spark.read.schema(MESSAGE).parquet(f"{topics_root}/{name}") for name in ("log", "changes"))
    return log.unionByName(changes)
