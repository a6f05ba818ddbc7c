"""Behaviour-log jobs and reports over ``base_log`` (seq, value, arrived_at).

``refine_logs`` is the production job: it quarantines dirty lines, corrects the
new-visitor flag per device and splits clean lines into start, page and
display outputs.  The reports below read the same parsed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.operators import behaviour as b
from riverbed.operators.graph import pagerank
from riverbed.sources.tables import read_for_parsing


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, tables_dir, "base_log", ["seq", "value", "arrived_at"])


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.parse_lines(_lines(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.clean(_parsed(spark, tables_dir))


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.correct_new_visitor(b.clean(_parsed(spark, tables_dir)))


# --- the refinement job ---------------------------------------------------------------

def refine_logs(lines: DataFrame, out_root: str) -> None:
    """Write the four outputs under ``out_root/stream=<dirty|start|page|display>/``.

    Dirty lines are written verbatim, start and page lines as their JSON with
    the corrected ``is_new`` (unknown members kept), display elements as JSON
    carrying their page's ``page_id``.  One pass writes all four folders.
    """
    (b.split(lines).select("stream", "record")
     .write.mode("errorifexists").partitionBy("stream").text(out_root))


def refine_behaviour_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every output row of the refinement: stream, seq, pos, mid, is_new, page_id, reason."""
    return b.split(_lines(spark, tables_dir), with_records=False).select(
        "stream", "seq", "pos", "mid", "is_new", "page_id", "reason")


def dirty_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be processed, with the first reason that applies."""
    return b.dirty(_parsed(spark, tables_dir)).select("seq", "reason", "value")


def new_visitor_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean line's new-visitor flag before and after correction."""
    return _flags(spark, tables_dir).select("seq", "mid", "is_new_in", "is_new")


def start_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start events with corrected flag and entry point."""
    f = _flags(spark, tables_dir).where(F.col("is_start"))
    return f.select("seq", "mid", "is_new",
                    J.scalar_text(J.member(F.col("doc"), "$.start.entry")).alias("entry"))


def page_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page events (every clean non-start line) with page ids and display count."""
    f = _flags(spark, tables_dir).where(~F.col("is_start"))
    return f.select("seq", "mid", "is_new", "page_id", "last_page_id",
                    F.coalesce(F.size("displays_arr"), F.lit(0)).cast("int").alias("displays"))


def display_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object element of page events' displays, labelled with the page id."""
    pages = _clean(spark, tables_dir).where(~F.col("is_start"))
    return b.displays_of(pages).select("seq", "pos", "page_id", "item", "item_type",
                                       "display_type", "display_order")


def duplicate_log_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts delivered more than once: first seq, copies, last seq.

    Lines are first grouped by a 256-bit digest of the text (a short key to
    shuffle); only lines whose digest repeats are then grouped by the exact
    text, so the full payloads of unique lines never cross the network.
    """
    lines = _lines(spark, tables_dir).select("seq", "value", F.sha2("value", 256).alias("h"))
    repeated = lines.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("h")
    cand = lines.join(repeated, "h", "left_semi")
    return (cand.groupBy("value")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("copies") > 1).select("first_seq", "copies", "last_seq"))


# --- daily reports ---------------------------------------------------------------------

def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices, clean lines and start / page lines per UTC day."""
    c = b.clean(_parsed(spark, tables_dir))
    return (c.withColumn("day", b.event_day(c)).groupBy("day").agg(
        F.countDistinct("mid").alias("devices"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_start")).alias("start_events"),
        F.count_if(~F.col("is_start")).alias("page_events")))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the devices first seen on a day are active again each number of days later.

    A device's days are gathered once, at most one entry a calendar day.  Lines
    without a valid day are left out.
    """
    c = b.clean(_parsed(spark, tables_dir))
    devices = (c.select("mid", b.event_day(c).alias("day")).where("day IS NOT NULL").groupBy("mid")
               .agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days")))
    active = (devices.select("cohort_day", F.explode("days").alias("day"))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active_devices")))
    first = F.max(F.when(F.col("days_after") == 0, F.col("active_devices"))).over(Window.partitionBy("cohort_day"))
    return (active.withColumn("cohort_devices", first)
            .select("cohort_day", "days_after", "cohort_devices", "active_devices",
                    (F.col("active_devices") / F.col("cohort_devices")).alias("retention")))


def daily_new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices counted as new per day after correction, and the day's original claims."""
    f = _flags(spark, tables_dir)
    return (f.withColumn("day", b.event_day(f)).groupBy("day").agg(
        F.count_if(F.col("is_new") == F.lit("1")).alias("new_devices"),
        F.count_if(F.col("claim")).alias("claims"))
        .where(F.col("new_devices") > 0))


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct devices and summed dwell time per (day, page)."""
    f = _clean(spark, tables_dir).where(~F.col("is_start") & F.col("page_id").isNotNull())
    during = J.integer_of(J.member(F.col("doc"), "$.page.during_time"))
    return (f.select(b.event_day(f).alias("day"), "page_id", "mid", during.alias("during"))
            .groupBy("day", "page_id").agg(
                F.count(F.lit(1)).alias("views"), F.countDistinct("mid").alias("devices"),
                F.sum("during").alias("during_ms")))


def display_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displays, distinct page views and most frequent page per displayed item.

    Every display row of one page view carries that view's page id, so
    distinct views per (item, page) add up to distinct views per item; one
    partial aggregation per (item, page) feeds both the totals and the top page.
    """
    pages = _clean(spark, tables_dir).where(~F.col("is_start"))
    d = b.displays_of(pages)
    per_page = d.groupBy("item_type", "item", "page_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("seq").alias("views"))
    known = F.col("page_id").isNotNull()
    return per_page.groupBy("item_type", "item").agg(
        F.sum("n").alias("displays"), F.sum("views").alias("page_views"),
        F.min_by(F.when(known, F.col("page_id")),
                 F.when(known, F.struct((-F.col("n")).alias("k"), F.col("page_id")))).alias("top_page"))


def start_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App starts and mean loading time per (day, entry point)."""
    f = _clean(spark, tables_dir).where(F.col("is_start"))
    return (f.select(b.event_day(f).alias("day"),
                     J.scalar_text(J.member(F.col("doc"), "$.start.entry")).alias("entry"),
                     J.number_of(J.member(F.col("doc"), "$.start.loading_time")).alias("loading"))
            .groupBy("day", "entry").agg(F.count(F.lit(1)).alias("starts"),
                                          F.avg("loading").alias("avg_loading_ms")))


def bounce_visits(spark: SparkSession, tables_dir: str, window_ms: int = 10_000) -> DataFrame:
    """Visit entries with no later page view of the same device within ``window_ms``.

    Rows are bucketed by (device, ts // window_ms).  The next strictly later
    view of a row is either inside its own bucket (a range frame over that
    small partition) or the earliest view of the next bucket (one aggregated
    row per bucket), so a very active device is spread over many buckets and
    no pairs of rows are ever formed.
    """
    from pyspark.sql import Window

    pages = (_clean(spark, tables_dir).where(~F.col("is_start") & F.col("ts_ms").isNotNull())
             .select("seq", "mid", "ts_ms", "last_page_id",
                     F.floor(F.col("ts_ms") / window_ms).alias("bucket")))
    w = (Window.partitionBy("mid", "bucket").orderBy("ts_ms")
         .rangeBetween(1, Window.unboundedFollowing))
    within = pages.withColumn("next_in", F.min("ts_ms").over(w))
    first_of_bucket = (pages.groupBy("mid", "bucket").agg(F.min("ts_ms").alias("next_out"))
                       .withColumn("bucket", F.col("bucket") - 1))
    entries = within.where(F.col("last_page_id").isNull()).join(first_of_bucket, ["mid", "bucket"], "left")
    nxt = F.coalesce("next_in", "next_out")
    return (entries.where(nxt.isNull() | (nxt > F.col("ts_ms") + window_ms))
            .select("seq", "mid", "ts_ms"))


def device_visits(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Visits of each device: page views with no more than ``gap_ms`` between one and the next.

    Views are first gathered per device and slot of ``gap_ms``.  No gap inside a slot can end
    a visit, so only slots are put in order: a busy device has as many rows there as one
    that looks at one page every half hour.
    """
    pages = _clean(spark, tables_dir).where(~F.col("is_start") & F.col("ts_ms").isNotNull()).select("mid", "ts_ms", "seq", "page_id")
    order = F.struct("ts_ms", "seq")
    slots = (pages.groupBy("mid", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(gap_ms))).alias("slot"))
             .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count("*").alias("page_views"),
                  F.min_by("page_id", order).alias("entry_page"), F.max_by("page_id", order).alias("exit_page")))
    in_order = Window.partitionBy("mid").orderBy("start_ms")
    pause = F.try_subtract(F.col("start_ms"), F.lag("end_ms").over(in_order))
    begins = F.when(pause <= gap_ms, 0).otherwise(1)
    return (slots.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order).cast("int"))
            .groupBy("mid", "visit")
            .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("page_views").alias("page_views"),
                 F.min_by("entry_page", "start_ms").alias("entry_page"), F.max_by("exit_page", "start_ms").alias("exit_page")))


def late_log_lines(spark: SparkSession, tables_dir: str, max_lag_ms: int = 3_600_000) -> DataFrame:
    """Clean lines that reached the topic more than ``max_lag_ms`` after their event time."""
    c = b.clean(_parsed(spark, tables_dir)).where(F.col("ts_ms").isNotNull())
    lag = F.unix_millis(F.col("arrived_at")) - F.col("ts_ms")
    return c.select("seq", "mid", "ts_ms", lag.alias("lag_ms")).where(F.col("lag_ms") > max_lag_ms)


def json_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (top-level field, JSON kind) among lines that are one JSON object."""
    p = _parsed(spark, tables_dir).where(F.col("doc").isNotNull())
    members = p.select(F.explode(J.object_map(F.col("doc"))).alias("field", "v"))
    return members.groupBy("field", J.kind(F.col("v")).alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"))


def page_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary rank of each page in the page-to-page navigation graph, with in-weight."""
    f = _clean(spark, tables_dir).where(~F.col("is_start"))
    src = J.text_of(J.member(F.col("doc"), "$.page.last_page_id"))
    dst = J.text_of(J.member(F.col("doc"), "$.page.page_id"))
    edges = (f.select(src.alias("src"), dst.alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
    # One row per distinct page pair: read twice below (ranks and in-weights), scanned once.
    edges = edges.cache()
    ranks = pagerank(edges)
    in_weight = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    return (ranks.join(in_weight, "node", "left")
            .select(F.col("node").alias("page_id"), "rank",
                    F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight")))


def approx_daily_devices(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per day, plus one all-days row (day NULL).

    Each day keeps a HyperLogLog sketch; the all-days estimate is the union of
    the day sketches, so days can be merged later without rescanning lines.
    """
    c = b.clean(_parsed(spark, tables_dir))
    sketches = (c.select(b.event_day(c).alias("day"), "mid").groupBy("day")
                .agg(F.hll_sketch_agg("mid", lg_config_k).alias("sketch")))
    per_day = sketches.select("day", F.hll_sketch_estimate("sketch").alias("devices_est"))
    total = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("date").alias("day"), F.hll_sketch_estimate("sketch").alias("devices_est"))
    return per_day.unionByName(total)


def new_visitor_claim_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claiming device: claims, whether one survived, first claim seq and all its lines."""
    f = _flags(spark, tables_dir)
    return (f.groupBy("mid").agg(
        F.count_if(F.col("claim")).alias("claims"),
        F.count_if(F.col("claim") & (F.col("is_new") == F.lit("1"))).alias("kept"),
        F.min(F.when(F.col("claim"), F.col("seq"))).alias("first_claim_seq"),
        F.count(F.lit(1)).alias("lines"))
        .where(F.col("claims") > 0))
