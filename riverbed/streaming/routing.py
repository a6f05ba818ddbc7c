"""Continuous routing of database changes by live rules, whichever of the two arrives first.

One query reads both feeds.  A change is routed by the rules in force at its commit time,
so it must wait until the rule feed has passed that time; changes that came too early are
kept and tried again with each micro-batch.  Any record of the rule feed moves its time
forward, so the feed needs a heartbeat: without one, changes after the last rule edit would
wait for the next edit.

Replay safety: a micro-batch writes its routed rows, the waiting changes and the rules to a
folder of its own, merges dimension rows (doing that again gives the same rows), and
last creates a commit file named by the batch.  A batch with a commit file is skipped on
replay, and readers and later batches only read what commit files name.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import changes as c
from riverbed.operators import routing as rt
from riverbed.plans.routing import routed
from riverbed.sources import keyed
from riverbed.sources.versions import read_text, write_text

ROUTED = ("seq bigint, output string, reason string, table_name string, type string, sink_table string, pk string, "
          "row string")
RECORD = "seq bigint, topic string, value string"
NOTHING = {"rows": None, "waiting": None, "rules": None, "rules_until": None}


def _commit_file(out_root: str, batch_id: int) -> str:
    return f"{out_root}/commits/{batch_id}"


class RouteBatch:
    """The per-micro-batch routing step (a ``foreachBatch`` function) over records with ``is_rule``.

    No change may come twice, in one batch or in two: the stream leaves out what is delivered again.
    """

    def __init__(self, out_root: str, database: str = "shop", catalog: str | None = None):
        self.out_root, self.database, self.catalog = out_root.rstrip("/"), database, catalog

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_text(spark, _commit_file(self.out_root, batch_id)) is not None:
            return
        before = json.loads(read_text(spark, _commit_file(self.out_root, batch_id - 1)) or json.dumps(NOTHING))
        done = dict(before, rows=None)
        folder = f"{self.out_root}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        batch = batch.withColumn("commit_ms", F.try_variant_get(F.try_parse_json("value"), "$.ts_ms", "bigint")).persist()
        try:
            rules, done["rules"], done["rules_until"] = self._rules(batch.where("is_rule"), before, f"{folder}/rules")
            changes = batch.where(~F.col("is_rule") & (F.get(F.split("topic", "[.]"), 1) == self.database)).select("seq", "topic", "value", "commit_ms")
            if before["waiting"]:
                changes = changes.unionByName(spark.read.schema(f"{RECORD}, commit_ms bigint").parquet(before["waiting"]))
            # Plain comparisons reach the Parquet reader, which then skips waiting changes that are all early or all due.
            time, until = F.col("commit_ms"), done["rules_until"]
            early, due = (F.lit(True), F.lit(False)) if until is None else (time >= until, time.isNull() | (time < until))
            changes.where(early).write.parquet(f"{folder}/waiting")
            rows = routed(c.drop_deletes(c.envelopes(changes.where(due), self.database, dedupe=False)), rules)
            rows.select(*[field.split()[0] for field in ROUTED.split(", ")]).write.parquet(f"{folder}/rows")
            done |= {"rows": f"{folder}/rows", "waiting": f"{folder}/waiting"}
            dimensions = spark.read.schema(ROUTED).parquet(done["rows"]).where("output = 'dimension'")
            keyed.upsert(dimensions, f"{self.out_root}/dimensions")
            if self.catalog:
                keyed.create_views(spark, f"{self.out_root}/dimensions", rt.dimension_schemas(rt.parsed_rules(rules)), self.catalog)
        finally:
            batch.unpersist()
        write_text(spark, _commit_file(self.out_root, batch_id), json.dumps(done))

    def _rules(self, new: DataFrame, before: dict, folder: str) -> tuple[DataFrame, str | None, int | None]:
        """All rule records so far, where they are kept, and the time that the rule feed has reached."""
        spark = new.sparkSession
        table = F.get(F.split("topic", "[.]"), 2)  # heartbeats name no table
        edits = new.where(table.isNotNull()).select("seq", "topic", "value")
        latest, edited = new.agg(F.max("commit_ms"), F.count(table)).first()
        times = [t for t in (before["rules_until"], latest) if t is not None]
        place = before["rules"]
        if place is None or edited:
            if place:
                edits = edits.unionByName(spark.read.schema(RECORD).parquet(place))
            edits.coalesce(1).write.parquet(folder)  # a table of rules, small by its nature
            place = folder
        return rt.rule_records(c.envelopes(spark.read.schema(RECORD).parquet(place))), place, max(times, default=None)


def route_changes(changes: DataFrame, rules: DataFrame, out_root: str, checkpoint: str, database: str = "shop",
                  catalog: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Route a stream of change records (seq, topic, value) by a stream of rule records of the same form.

    Records of ``changes`` that are delivered again are left out; the state keeps every seq seen.  With ``catalog``
    each dimension table can be read by its name in that database.
    """
    fields = ["seq", "topic", "value"]
    both = (changes.select(*fields).dropDuplicates(["seq"]).withColumn("is_rule", F.lit(False))
            .unionByName(rules.select(*fields).withColumn("is_rule", F.lit(True))))
    return (both.writeStream.foreachBatch(RouteBatch(out_root, database, catalog)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def _commits(spark: SparkSession, out_root: str) -> list[dict]:
    if read_text(spark, _commit_file(out_root, 0)) is None:
        return []
    return [json.loads(row.value) for row in spark.read.text(f"{out_root}/commits", wholetext=True).collect()]


def read_routed(spark: SparkSession, out_root: str) -> DataFrame:
    """Every routed row of committed micro-batches."""
    paths = [commit["rows"] for commit in _commits(spark, out_root.rstrip("/"))]
    return spark.read.schema(ROUTED).parquet(*paths) if paths else spark.createDataFrame([], ROUTED)


def read_dimensions(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest row of each key of all dimension tables."""
    return keyed.read(spark, f"{out_root.rstrip('/')}/dimensions")
