"""Continuous jobs: behaviour-log split, change capture, running host gold, topic passthrough.

Each function starts its queries and returns them; a caller chooses the
trigger (``processingTime`` in production, ``availableNow`` for catch-up runs).
All sinks are the exactly-once file sink unless stated otherwise, and every
query keeps its progress and state under its own checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions import json as J
from riverbed.operators import behaviour as b
from riverbed.operators import changes as c
from riverbed.operators import gifts as g
from riverbed.plans.ingest import ingest
from riverbed.sources.topics import file_sink
from riverbed.sources.versions import current, new_version_path, publish
from riverbed.streaming.visitors import corrected_lines, first_visits


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def refine_behaviour_log(lines: DataFrame, out_root: str, checkpoint_root: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Split the log continuously: start/page/display rows (stateful) and dirty lines (stateless).

    Clean rows land under ``out_root/clean/stream=<start|page|display>``;
    dirty lines, verbatim with their reason, under ``out_root/dirty``.  The
    dirty query is separate and stateless, so bad lines never pile onto one
    state key.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    rows = b.outputs(corrected_lines(lines))
    clean = _start(file_sink(rows, f"{out_root}/clean", f"{checkpoint_root}/clean", ("stream",)), trigger)
    dirty = b.dirty(b.parse_lines(lines)).select("seq", "reason", "value")
    bad = _start(file_sink(dirty, f"{out_root}/dirty", f"{checkpoint_root}/dirty"), trigger)
    return [clean, bad]


def new_visitor_flags(lines: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Corrected new-visitor flags of every clean line, device memory kept across restarts."""
    rows = corrected_lines(lines).select("seq", "mid", "is_new_in", "is_new")
    return _start(file_sink(rows, out_dir, checkpoint), trigger or {"processingTime": "10 seconds"})


def unique_visitors(lines: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """First entry page view per device and day, each pair emitted once."""
    return _start(file_sink(first_visits(lines), out_dir, checkpoint),
                  trigger or {"processingTime": "10 seconds"})


def passthrough(lines: DataFrame, out_dir: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Copy raw lines unchanged to an output topic, keyed by seq as the record id."""
    records = lines.select(F.col("seq").cast("string").alias("key"), "value", "seq")
    return _start(file_sink(records, out_dir, checkpoint), trigger or {"processingTime": "10 seconds"})


def ingest_events(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Collector intake: events with a JSON body, all their headers and the event-time header stamped."""
    kept = ingest(events).select("event_id", "body", "headers", "timestamp_header", "header_count")
    return _start(file_sink(kept, out_dir, checkpoint), trigger or {"processingTime": "10 seconds"})


def capture_changes(records: DataFrame, database: str, out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish envelopes of one database, keyed by seq.

    Redelivered copies share seq and are dropped, however late they come.  No
    watermark is used, as it would drop records captured late; the state therefore
    keeps every seq seen, one number each, spread over the cluster.
    """
    unique = records.dropDuplicates(["seq"])
    env = c.envelopes(unique, database, dedupe=False)
    record = F.to_json(F.struct(
        "database", F.col("table_name").alias("tableName"), "type",
        F.col("before_v").alias("before"), F.col("after_v").alias("after"), "seq"))
    out = env.select(F.col("seq").cast("string").alias("key"), record.alias("value"), "seq", "database",
                     "table_name", "type", "row_id", "before", "after")
    return _start(file_sink(out, out_dir, checkpoint), trigger or {"processingTime": "10 seconds"})


def paid_order_lines(records: DataFrame, database: str, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Join each new payment with the lines of the order it pays, whichever is captured first.

    Either may come any time after the other, so the join's state keeps the few fields it needs of both for good.
    Redelivered records are left out by their seq.
    """
    def inserted(table: str, **fields: str) -> DataFrame:
        rows = records.where(F.get(F.split("topic", "[.]"), 2) == table).dropDuplicates(["seq"])
        image = {name: F.try_variant_get(F.col("after_v"), f"$.{name}", kind).alias(alias)
                 for alias, (name, kind) in ((a, f.split(":")) for a, f in fields.items())}
        return c.envelopes(rows, database, dedupe=False).where("type = 'insert'").select("seq", "after_v", *image.values())

    payments = (inserted("payment_info", payment_id="id:bigint", order_id="order_id:bigint", user_id="user_id:bigint")
                .withColumn("payment_type", J.scalar_text(J.member(F.col("after_v"), "$.payment_type")))
                .withColumnRenamed("seq", "payment_seq").drop("after_v"))
    lines = (inserted("order_detail", detail_id="id:bigint", order="order_id:bigint", sku_id="sku_id:bigint", order_price="order_price:decimal(12,2)")
             .withColumn("sku_num", c.digits(J.member(F.col("after_v"), "$.sku_num")))
             .withColumnRenamed("seq", "detail_seq").drop("after_v"))
    pairs = payments.join(lines, F.col("order_id") == F.col("order")).select(
        "payment_seq", "detail_seq", "order_id", "payment_id", "user_id", "payment_type", "detail_id", "sku_id", "order_price", "sku_num")
    return _start(file_sink(pairs, out_dir, checkpoint), trigger or {"processingTime": "10 seconds"})


def host_gold(gifts: DataFrame, sessions: DataFrame, out_root: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    """Running gold and joined session lines per (host, area), kept current as gifts arrive.

    Session lines are a static table, counted per (vid, uid, area) so a
    repeated line weighs its gold again.  Gold is a running sum of every valid
    gift; the session count adds a session's line count when its first valid
    gift arrives (de-duplicated on vid).  Updated totals are merged into a
    versioned table by key each micro-batch; merging the same update twice
    gives the same table, so a replayed batch is harmless.
    """
    lines = sessions.where(F.col("vid").isNotNull()).groupBy("vid", "uid", "area").agg(
        F.count(F.lit(1)).alias("k"))
    valid = g.valid_gifts(gifts).where(F.col("vid").isNotNull()).select("vid", "gold")
    gold = valid.join(lines, "vid").select("uid", "area", (F.col("gold") * F.col("k")).alias("gold"),
                                           F.lit(0).cast("bigint").alias("sessions"))
    firsts = valid.dropDuplicates(["vid"]).join(lines, "vid").select(
        "uid", "area", F.lit(0).cast("bigint").alias("gold"), F.col("k").alias("sessions"))
    totals = gold.unionByName(firsts).groupBy("uid", "area").agg(
        F.sum("gold").alias("gold"), F.sum("sessions").alias("sessions"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            previous = spark.read.parquet(current(spark, out_root))
            keys = batch.select(F.col("uid").alias("_u"), F.col("area").alias("_a"))
            same = (previous["uid"] == keys["_u"]) & previous["area"].eqNullSafe(keys["_a"])
            merged = previous.join(keys, same, "left_anti").unionByName(batch)
        except FileNotFoundError:
            merged = batch
        version = new_version_path(out_root)
        merged.write.parquet(version)
        publish(spark, out_root, version)

    return (totals.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def read_host_gold(spark, out_root: str) -> DataFrame:
    """The latest published running totals."""
    return spark.read.parquet(current(spark, out_root))
