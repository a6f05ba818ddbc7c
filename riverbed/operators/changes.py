"""Change capture: normalise row-level change records into one envelope.

Records are ``seq, topic ("server.database.table"), value`` where value is
JSON with ``before``, ``after``, ``op`` and ``ts_ms``.  Row images stay
VARIANT objects, so long decimals keep every digit and unknown columns survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.functions.numbers import PLAIN_DIGITS, unix_day_ms


def op_type(op: Column) -> Column:
    """c -> insert, u -> update, d -> delete, r -> read; any other op lower-cased."""
    return (F.when(op == F.lit("c"), F.lit("insert")).when(op == F.lit("u"), F.lit("update"))
            .when(op == F.lit("d"), F.lit("delete")).when(op == F.lit("r"), F.lit("read"))
            .otherwise(F.lower(op)))


def image_json(image: Column) -> Column:
    """A row image as JSON object text; a NULL or absent image becomes ``{}``."""
    return F.when(J.is_null_or_absent(image), F.lit("{}")).otherwise(F.to_json(image))


def digits(member: Column) -> Column:
    """The whole number that a member's text spells in plain digits, else NULL."""
    text = J.scalar_text(member)
    return F.when(text.rlike(PLAIN_DIGITS), text.try_cast("bigint"))


def envelopes(records: DataFrame, database: str | None = None, dedupe: bool = True) -> DataFrame:
    """One envelope per seq: seq, database, table_name, type, commit_ms, before, after, row_id.

    Tombstones (NULL value) give nothing; records delivered twice (same seq)
    count once.  ``before_v`` and ``after_v`` keep the images as VARIANT for
    later steps.  With ``database`` only that database's records are kept
    (the filter runs before the de-duplication, on the topic text).  Streams
    pass ``dedupe=False`` after de-duplicating within a watermark.
    """
    parts = F.split(F.col("topic"), "[.]")
    kept = records.where(F.col("value").isNotNull())
    kept = kept.withColumn("database", F.get(parts, 1)).withColumn("table_name", F.get(parts, 2))
    if database is not None:
        kept = kept.where(F.col("database") == F.lit(database))
    if dedupe:
        # Records sharing a seq are identical copies, so whole-row distinct drops them; it
        # plans as a hash aggregate that already removes copies map-side.
        kept = kept.select("seq", "database", "table_name", "value").distinct()
    doc = F.try_parse_json(F.col("value"))
    parsed = J.with_parsed(kept.select("seq", "database", "table_name", "value"), doc, "doc") \
        .drop("value").where(F.col("doc").isNotNull())
    before = J.member(F.col("doc"), "$.before")
    after = J.member(F.col("doc"), "$.after")
    row_id = F.coalesce(F.try_variant_get(after, "$.id", "bigint"),
                        F.try_variant_get(before, "$.id", "bigint"))
    return parsed.select(
        "seq", "database", "table_name",
        op_type(J.text_of(J.member(F.col("doc"), "$.op"))).alias("type"),
        F.try_variant_get(F.col("doc"), "$.ts_ms", "bigint").alias("commit_ms"),
        image_json(before).alias("before"), image_json(after).alias("after"),
        row_id.alias("row_id"),
        F.when(~J.is_null_or_absent(before), before).alias("before_v"),
        F.when(~J.is_null_or_absent(after), after).alias("after_v"))


def drop_deletes(env: DataFrame) -> DataFrame:
    """Remove envelopes whose type is exactly ``delete``; a NULL type is kept."""
    return env.where(~F.col("type").eqNullSafe(F.lit("delete")))


def commit_day(env: DataFrame) -> Column:
    return unix_day_ms(F.col("commit_ms"))


def latest_rows(env: DataFrame) -> DataFrame:
    """Current image per (table_name, row_id): the largest seq decides; deletes remove the row.

    ``max_by`` is aggregated partially before the shuffle.
    """
    last = (env.where(F.col("row_id").isNotNull())
            .groupBy("table_name", "row_id")
            .agg(F.max_by(F.struct("type", "after", "after_v"), F.col("seq")).alias("l"),
                 F.max("seq").alias("last_seq")))
    return (last.where(~F.col("l.type").eqNullSafe(F.lit("delete")))
            .select("table_name", F.col("row_id").alias("id"), F.col("l.after").alias("row"),
                    F.col("l.after_v").alias("row_v"), "last_seq"))
