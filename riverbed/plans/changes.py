"""Change-capture jobs and reports over ``db_changes`` (seq, topic, value, captured_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.operators import changes as c
from riverbed.operators.ranking import rank_within
from riverbed.sources.tables import read_for_parsing

ENVELOPE_COLUMNS = ("seq", "database", "table_name", "type", "commit_ms", "before", "after")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, tables_dir, "db_changes", ["seq", "topic", "value", "captured_at"])


def change_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured change, of any database, as a uniform envelope."""
    return c.envelopes(_records(spark, tables_dir)).select(*ENVELOPE_COLUMNS)


def capture(records: DataFrame, database: str) -> DataFrame:
    """Envelopes of one database with the row id, ready to publish."""
    return c.envelopes(records, database).select(
        "seq", "database", "table_name", "type", "row_id", "before", "after")


def capture_changes(spark: SparkSession, tables_dir: str, database: str = "shop") -> DataFrame:
    """Envelopes of one database (``shop`` by default) with their row id."""
    return capture(_records(spark, tables_dir), database)


def drop_delete_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes other than deletes, ready for routing."""
    return c.drop_deletes(c.envelopes(_records(spark, tables_dir))).select("seq", "table_name", "type")


def table_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes and distinct changed rows per (database, table, type, commit day)."""
    env = c.envelopes(_records(spark, tables_dir))
    return (env.withColumn("day", c.commit_day(env))
            .groupBy("database", "table_name", "type", "day")
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("row_id").alias("rows")))


def _current(spark: SparkSession, tables_dir: str, database: str = "shop",
             tables: list[str] | None = None) -> DataFrame:
    env = c.envelopes(_records(spark, tables_dir), database)
    if tables:
        # Filters on table_name run before the JSON parse (it comes from the topic text).
        env = env.where(F.col("table_name").isin(tables))
    return c.latest_rows(env)


def latest_row_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current image of every shop row after replaying the change log, deletes applied."""
    return _current(spark, tables_dir).select("table_name", "id", "row", "last_seq")


def user_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each user row version (slowly changing dimension, type 2).

    Changes are numbered per id in seq order by ``rank_within``, and each one
    finds the next change of its id by an equi-join on (id, number + 1).  No
    window is partitioned by id, so an id changed very often is spread over
    many tasks.
    """
    env = (c.envelopes(_records(spark, tables_dir), "shop")
           .where((F.col("table_name") == F.lit("user_info")) & F.col("row_id").isNotNull())
           .select("row_id", "seq", "type", "commit_ms", "after_v"))
    changes = rank_within(env, ["row_id"], [F.col("seq")], "pos")
    following = changes.select("row_id", (F.col("pos") - 1).alias("pos"), F.col("commit_ms").alias("valid_to_ms"))
    starts = (changes.join(following, ["row_id", "pos"], "left")
              .where(F.col("type").isin("insert", "read", "update")))
    versions = rank_within(starts, ["row_id"], [F.col("seq")], "version")
    return versions.select(
        F.col("row_id").alias("id"), "version",
        J.scalar_text(J.member(F.col("after_v"), "$.user_level")).alias("user_level"),
        J.scalar_text(J.member(F.col("after_v"), "$.name")).alias("name"),
        F.col("commit_ms").alias("valid_from_ms"), "valid_to_ms",
        F.col("valid_to_ms").isNull().alias("is_current"))


def _cols(df: DataFrame, prefix: str, **fields: str) -> DataFrame:
    out = [F.col("id").alias(f"{prefix}_id")]
    for name, spec in fields.items():
        path, kind = spec.split(":")
        m = J.member(F.col("row_v"), f"$.{path}")
        out.append((J.scalar_text(m) if kind == "text" else F.try_variant_get(m, "$", kind)).alias(name))
    return df.select(*out)


def order_lines_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order lines with their order, product and province.

    Every current order line is kept (left joins).  A hot product shows up as a
    skewed join key; adaptive execution splits that partition.  No side is
    hinted for broadcast: adaptive execution broadcasts a side (the province
    table, typically) only once its measured size is under the session's
    broadcast threshold.
    """
    # One pass over the change log builds the current rows of all four tables; the
    # four join sides read that persisted result instead of replaying the log again.
    cur = _current(spark, tables_dir, tables=["order_detail", "order_info", "sku_info", "base_province"])
    cur = cur.persist()
    detail = cur.where(F.col("table_name") == F.lit("order_detail"))
    lines = detail.select(
        F.col("id").alias("detail_id"),
        F.try_variant_get(J.member(F.col("row_v"), "$.order_id"), "$", "bigint").alias("order_id"),
        F.try_variant_get(J.member(F.col("row_v"), "$.sku_id"), "$", "bigint").alias("sku_id"),
        c.digits(J.member(F.col("row_v"), "$.sku_num")).alias("sku_num"),
        F.try_variant_get(J.member(F.col("row_v"), "$.order_price"), "$", "decimal(12,2)")
        .alias("order_price"))
    orders = _cols(cur.where(F.col("table_name") == F.lit("order_info")), "order",
                   user_id="user_id:bigint", province_id="province_id:bigint",
                   order_status="order_status:text")
    skus = _cols(cur.where(F.col("table_name") == F.lit("sku_info")), "sku",
                 sku_name="sku_name:text", category3_id="category3_id:bigint")
    provinces = _cols(cur.where(F.col("table_name") == F.lit("base_province")), "province",
                      province_name="name:text")
    return (lines.join(orders, "order_id", "left").join(skus, "sku_id", "left")
            .join(provinces, "province_id", "left")
            .select("detail_id", "order_id", "sku_id", "sku_num", "order_price", "user_id",
                    "province_id", "order_status", "sku_name", "category3_id", "province_name"))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and payments that contradict each other, with the first finding that applies.

    Payments are summed per order before the join.  Payments without an order id are one group, which no order matches.
    """
    current = _current(spark, tables_dir, tables=["order_info", "payment_info"])

    def amount():
        return F.try_variant_get(F.col("row_v"), "$.total_amount", "decimal(38,2)")

    orders = current.where("table_name = 'order_info'").select(
        F.col("id").alias("order"), J.scalar_text(J.member(F.col("row_v"), "$.order_status")).alias("order_status"), amount().alias("order_amount"))
    payments = (current.where("table_name = 'payment_info'")
                .groupBy(F.try_variant_get(F.col("row_v"), "$.order_id", "bigint").alias("paid_order"))
                .agg(F.count("*").alias("payments"), F.sum(amount()).cast("decimal(38,2)").alias("paid_amount")))
    paid, status = F.col("payments").isNotNull(), F.col("order_status").eqNullSafe("1002")
    finding = (F.when(F.col("order").isNull(), "missing_order").when(~paid & status, "missing_payment")
               .when(paid & ~status, "wrong_status")
               .when(paid & ~F.col("paid_amount").eqNullSafe(F.col("order_amount")), "amount_differs"))
    return (orders.join(payments, F.col("order") == F.col("paid_order"), "full").withColumn("finding", finding).where("finding IS NOT NULL")
            .select(F.coalesce("order", "paid_order").alias("order_id"), "finding", "order_status", "order_amount", "paid_amount",
                    F.coalesce("payments", F.lit(0)).alias("payments")))


def order_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per creation day and current status, with their exact total amount."""
    orders = _current(spark, tables_dir, tables=["order_info"])
    created = J.scalar_text(J.member(F.col("row_v"), "$.create_time"))
    return (orders.select(F.substring(created, 1, 10).alias("day"),
                          J.scalar_text(J.member(F.col("row_v"), "$.order_status")).alias("order_status"),
                          F.try_variant_get(J.member(F.col("row_v"), "$.total_amount"), "$",
                                            "decimal(38,2)").alias("amount"))
            .groupBy("day", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount")))
