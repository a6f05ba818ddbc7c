"""App traffic by channel, region and version, and the way from the home page to payment.

Both reports read the behaviour log once and shrink it per device before anything is
compared or counted across devices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.operators import behaviour as b
from riverbed.sources.tables import read_for_parsing

WEEK_MS = 604_800_000
#: Pages on the way to a payment, in order.
PURCHASE_PAGES = ("home", "good_detail", "cart", "trade", "payment")
#: The traffic report's dimensions and where a log line holds them.
DIMENSIONS = {"channel": "$.common.ch", "region": "$.common.ar", "version": "$.common.vc"}


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.clean(b.parse_lines(read_for_parsing(spark, tables_dir, "base_log", ["seq", "value", "arrived_at"])))


def visitor_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices, starts, page views, new devices and dwell time per day, for every choice of dimensions.

    ``level`` names the dimensions that a row is counted by; the others are NULL in it.  The
    first new-visitor claim of a device is found among its totals per day and dimension values,
    so the log is read once and no device's lines come together in one task.
    """
    names = list(DIMENSIONS)
    lines = _clean(spark, tables_dir)
    totals = (lines.select(b.event_day(lines).alias("day"), "mid", "seq", "is_start", "claim", "is_new_in",
                           *[J.text_of(J.member(F.col("doc"), path)).alias(name) for name, path in DIMENSIONS.items()],
                           J.integer_of(J.member(F.col("doc"), "$.page.during_time")).alias("during"))
              .groupBy("day", *names, "mid")
              .agg(F.count_if("is_start").alias("starts"), F.count_if(~F.col("is_start")).alias("page_views"),
                   F.sum(F.when(~F.col("is_start"), F.col("during"))).alias("during_ms"),
                   F.min(F.when(F.col("claim"), F.col("seq"))).alias("claimed"),
                   # The number 1 is no claim, and the correction leaves it as it is.
                   F.count_if(~F.col("claim") & (F.col("is_new_in") == "1")).alias("unclaimed")))
    first = F.col("claimed") == F.min("claimed").over(Window.partitionBy("mid"))
    totals = totals.withColumn("new", F.col("unclaimed") + F.when(first, 1).otherwise(0))
    levels = [["day", *chosen] for size in range(len(names) + 1) for chosen in combinations(names, size)]
    level = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in names])
    return (totals.groupingSets(levels, "day", *names)
            .agg(level.alias("level"), F.countDistinct("mid").alias("devices"), F.sum("starts").alias("starts"),
                 F.sum("page_views").alias("page_views"), F.sum("new").alias("new_devices"), F.sum("during_ms").alias("during_ms"))
            .select("day", "level", *names, "devices", "starts", "page_views", "new_devices", "during_ms"))


def furthest_steps(views: DataFrame, pages: Sequence[str] = PURCHASE_PAGES, within_ms: int = WEEK_MS) -> DataFrame:
    """How many of ``pages`` each device views in order within ``within_ms``, and its fastest way there.

    ``views`` has mid, page_id and ts_ms.  Every view learns the latest possible start of a way
    that ends with it, from the views of the page before.  A way fits into two neighbouring
    periods of ``within_ms``, so each is looked at with the one before it only: a task holds
    two periods of a device, however long its history is.
    """
    step = F.array_position(F.array(*map(F.lit, pages)), F.col("page_id")).cast("int")
    period = F.expr(f"ts_ms div {within_ms}")
    rows = (views.where(F.col("page_id").isin(*pages) & F.col("ts_ms").isNotNull()).select("mid", "ts_ms", step.alias("step")).distinct()
            .withColumn("period", F.explode(F.array(period, period + 1))))
    earlier = Window.partitionBy("mid", "period").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("began", F.when(F.col("step") == 1, F.col("ts_ms")))
    for k in range(2, len(pages) + 1):
        before = F.max(F.when(F.col("step") == k - 1, F.col("began"))).over(earlier)
        in_time = F.try_subtract(F.col("ts_ms"), before) <= within_ms
        rows = rows.withColumn("began", F.when((F.col("step") == k) & in_time, before).otherwise(F.col("began")))
    best = F.min(F.struct((-F.col("step")).alias("back"), (F.col("ts_ms") - F.col("began")).alias("span_ms")))
    return (rows.where("began IS NOT NULL").groupBy("mid").agg(best.alias("best"))
            .select("mid", (-F.col("best.back")).alias("steps"), "best.span_ms"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each device gets from the home page to payment within a week."""
    page = J.text_of(J.member(F.col("doc"), "$.page.page_id"))
    return furthest_steps(_clean(spark, tables_dir).where(~F.col("is_start")).select("mid", "ts_ms", page.alias("page_id")))
