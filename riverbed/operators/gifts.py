"""Live-stream sessions and gifts: typed reads, gold totals and host totals.

Gold arrives as text.  Only a trimmed, optionally signed run of ASCII digits
that fits a bigint counts; every other gift line is ignored by the totals and
can be quarantined with ``invalid_gold_lines``.

Scale notes: gifts are summed per session *before* the join, so the join sees
one row per session however popular the session is (partial aggregation
collapses a hot session map-side), and host totals are again a partial
aggregation, so a star host does not pile onto one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.numbers import int_from_text


def typed_sessions(sessions: DataFrame) -> DataFrame:
    """Session lines with numeric text read as integers (NULL when not a signed integer)."""
    return sessions.select(
        "vid", "uid", "area", "status",
        int_from_text("start_time").alias("start_s"),
        int_from_text("end_time").alias("end_s"),
        F.col("watch_num").cast("bigint").alias("watch_num"),
        int_from_text("share_num").alias("share_count"),
        "type")


def typed_gifts(gifts: DataFrame) -> DataFrame:
    """Gift lines with ``gold_amount`` (NULL when invalid) and ``gold_ok``."""
    amount = int_from_text("gold")
    return gifts.select(
        "uid", "vid", "good_id",
        amount.alias("gold_amount"),
        amount.isNotNull().alias("gold_ok"),
        F.col("timestamp").cast("bigint").alias("ts"),
        "type")


def valid_gifts(gifts: DataFrame) -> DataFrame:
    """Gift lines whose gold is valid, with ``gold`` as a bigint; repeated lines kept."""
    return gifts.withColumn("gold", int_from_text("gold")).where(F.col("gold").isNotNull())


def invalid_gold_lines(gifts: DataFrame) -> DataFrame:
    """Gift lines whose gold is not a valid amount, unchanged."""
    return gifts.where(int_from_text("gold").isNull())


def session_totals(gifts: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Valid gold summed per session (and ``extra_keys``); gifts with NULL vid are ignored."""
    keys = [*extra_keys, "vid"]
    return (valid_gifts(gifts).where(F.col("vid").isNotNull())
            .groupBy(*keys)
            .agg(F.sum("gold").alias("gold"), F.count(F.lit(1)).alias("gifts")))


def join_sessions(totals: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attach session totals to every session line (inner join on exact vid text).

    A repeated session line yields its own row, so its gold counts again.
    """
    return totals.join(sessions.select("vid", "uid", "area"), "vid", "inner")


def host_totals(joined: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Gold and joined session lines per (``extra_keys``, uid, area)."""
    return (joined.groupBy(*extra_keys, "uid", "area")
            .agg(F.sum("gold").alias("gold"), F.count(F.lit(1)).alias("sessions")))
