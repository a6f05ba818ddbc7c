"""Keyed tables: the latest row of every key, stored in buckets of keys.

An upsert rewrites only the buckets that hold a changed key.  It writes them to a new version
folder, then publishes which folder holds which bucket, so a failed run changes nothing
and readers never see half of one.  Merging the same changes again gives the same rows.

``register`` shows the rows in the catalog as one partitioned table, whose partitions
point to the current version of each bucket.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources import versions

ROWS = "pk string, row string, last_seq bigint, sink_table string"
BUCKETS = 32
#: Name of the catalog table that holds the rows of all keyed tables of a database.
ROWS_TABLE = "dimension_rows"


def latest_rows(changes: DataFrame) -> DataFrame:
    """Per (sink_table, pk) the change with the largest seq; its row replaces earlier ones whole."""
    return (changes.where(F.col("pk").isNotNull()).groupBy("sink_table", "pk")
            .agg(F.max_by("row", "seq").alias("row"), F.max("seq").alias("last_seq")))


def _published(spark: SparkSession, root: str) -> dict:
    """The number of buckets and the version folder of each bucket."""
    try:
        return json.loads(versions.current(spark, root))
    except FileNotFoundError:
        return {"buckets": None, "parts": {}}


def _read(spark: SparkSession, root: str, parts: dict[str, str]) -> DataFrame:
    paths = [f"{root}/{version}/{part}" for part, version in sorted(parts.items())]
    if not paths:
        return spark.createDataFrame([], ROWS)
    rows = spark.read.schema(f"{ROWS}, key_bucket int, version string").option("basePath", root).parquet(*paths)
    return rows.select("pk", "row", "last_seq", "sink_table")


def read(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of all tables: pk, row, last_seq, sink_table."""
    root = root.rstrip("/")
    return _read(spark, root, _published(spark, root)["parts"])


def upsert(changes: DataFrame, root: str, buckets: int = BUCKETS) -> list[str]:
    """Merge changes (seq, sink_table, pk, row); the largest seq of a key wins.  Return the buckets that were rewritten.

    ``buckets`` is the number of buckets a table; the first upsert fixes it.
    """
    spark, root = changes.sparkSession, root.rstrip("/")
    state = _published(spark, root)
    buckets = state["buckets"] or buckets
    changed = latest_rows(changes).persist()
    bucket = F.pmod(F.xxhash64("pk"), F.lit(buckets)).cast("int").alias("key_bucket")
    try:
        touched = {f"sink_table={r.sink_table}/key_bucket={r.key_bucket}" for r in changed.select("sink_table", bucket).distinct().collect()}
        if not touched:
            return []
        before = _read(spark, root, {p: v for p, v in state["parts"].items() if p in touched})
        merged = latest_rows(changed.unionByName(before).withColumnRenamed("last_seq", "seq"))
        version = f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (merged.select("*", bucket).repartition("sink_table", "key_bucket")
         .write.partitionBy("sink_table", "key_bucket").parquet(f"{root}/{version}"))
    finally:
        changed.unpersist()
    state = {"buckets": buckets, "parts": state["parts"] | {part: version for part in touched}}
    versions.publish(spark, root, json.dumps(state))
    return sorted(touched)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(spark: SparkSession, root: str, database: str) -> str:
    """Point the catalog table ``database``.dimension_rows to the current buckets below ``root``; return its name.

    Only buckets newer than the last call are pointed anew.  Readers see each key's old or new row at any time.
    """
    root, name = root.rstrip("/"), f"`{database}`.{ROWS_TABLE}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"CREATE TABLE {name} ({ROWS}, key_bucket int) USING parquet PARTITIONED BY (sink_table, key_bucket) "
                  f"LOCATION {_quoted(root + '/catalog')} TBLPROPERTIES ('newest' = '')")
    seen = spark.sql(f"SHOW TBLPROPERTIES {name} ('newest')").first()["value"]
    parts = {part: version for part, version in _published(spark, root)["parts"].items() if version > seen}
    for part, version in sorted(parts.items()):
        table, bucket = (field.partition("=")[2] for field in part.split("/"))
        spec, place = f"PARTITION (sink_table = {_quoted(table)}, key_bucket = {bucket})", _quoted(f"{root}/{version}/{part}")
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION {place}")
        spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {place}")
    if parts:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('newest' = {_quoted(max(parts.values()))})")
    return name


def create_views(spark: SparkSession, root: str, schemas: DataFrame, database: str) -> list[str]:
    """Create a view with text columns for each table that has none yet; return the names of the new ones.

    ``schemas`` (sink_table, columns, pk, extend) has one row per table, with names that are plain identifiers; others are
    left out.  Existing views are never altered.  pk and extend are kept as properties, never run as SQL.
    """
    rows, created = register(spark, root, database), []
    for table in schemas.collect():  # as many rows as tables
        columns = table.columns.split(",")
        if not all(name.isascii() and name.isidentifier() for name in [table.sink_table, *columns]) or table.pk not in columns:
            continue
        name = f"`{database}`.`{table.sink_table}`"
        if spark.catalog.tableExists(name):
            continue
        members = ", ".join(f"try_variant_get(image, '$.{column}', 'string') AS `{column}`" for column in columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} TBLPROPERTIES ('pk' = {_quoted(table.pk)}, 'extend' = {_quoted(table.extend or '')}) AS "
                  f"SELECT {members} FROM (SELECT parse_json(row) AS image FROM {rows} WHERE sink_table = {_quoted(table.sink_table)})")
        created.append(table.sink_table)
    return created
