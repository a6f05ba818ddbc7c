"""A feed of routing rules: the rows a rule table holds when the job first starts, then its changes.

The position up to which the table was read is saved with its rows.  The stream takes only
records after that position, so none is missing and none comes twice, and a restart goes on from
the stream's checkpoint without reading the table again.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import changes as c
from riverbed.operators import routing as rt
from riverbed.plans.routing import RULE_DATABASE, RULE_TABLE
from riverbed.sources.topics import file_sink
from riverbed.sources.versions import new_version_path, read_text, write_text

ENTRY = "seq bigint, type string, " + ", ".join(f"{field} string" for field in rt.RULE_FIELDS)
FIELDS = ["seq", "type", *rt.RULE_FIELDS]


def follow_rules(read_table: Callable[[], tuple[DataFrame, int]], records: DataFrame, out_root: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Feed the rules of a table and then the stream ``records`` (seq, topic, value) of its changes.

    ``read_table`` returns the table's rules (seq of the record that last set each, and the rule fields) and the
    seq of the last change they reflect.  It is called only if no earlier start has saved them.
    """
    spark, start = records.sparkSession, f"{out_root.rstrip('/')}/start"
    saved = read_text(spark, start)
    if saved is None:
        rules, position = read_table()
        rows = new_version_path(f"{out_root.rstrip('/')}/existing")
        rules.withColumn("type", F.lit("read")).select(*FIELDS).write.parquet(rows)
        saved = json.dumps({"position": position, "rows": rows})
        write_text(spark, start, saved)
    later = records.where(F.col("seq") > json.loads(saved)["position"]).dropDuplicates(["seq"])
    env = c.envelopes(later, RULE_DATABASE, dedupe=False).where(F.col("table_name") == RULE_TABLE)
    return (file_sink(rt.feed_entries(env).select(*FIELDS), f"{out_root.rstrip('/')}/changes", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_feed(spark: SparkSession, out_root: str) -> DataFrame:
    """All entries so far."""
    root = out_root.rstrip("/")
    existing = spark.read.schema(ENTRY).parquet(json.loads(read_text(spark, f"{root}/start"))["rows"])
    return existing.unionByName(spark.read.schema(ENTRY).parquet(f"{root}/changes"))
