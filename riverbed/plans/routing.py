"""Routing jobs: live rules decide whether each shop change becomes a fact, a dimension row,
or stays unrouted.

Inputs are ``db_changes`` (data changes) and ``rule_changes`` (change records of
the rule table, same shape).  Deletes are dropped before routing, so deleted
source rows remain in dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.operators import changes as c
from riverbed.operators import routing as rt
from riverbed.operators.ranking import rank_within
from riverbed.session import shared_path
from riverbed.sources import keyed
from riverbed.sources.tables import read_for_parsing, read_table

RULE_DATABASE, RULE_TABLE = "realtime_config", "table_process"
DEFAULT_TOPIC = "dwd_default"


def _rule_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rule_records(c.envelopes(read_table(spark, tables_dir, "rule_changes")))


def _changes(spark: SparkSession, tables_dir: str, database: str = "shop") -> DataFrame:
    records = read_for_parsing(spark, tables_dir, "db_changes", ["seq", "topic", "value", "captured_at"])
    return c.drop_deletes(c.envelopes(records, database))


def routed(changes: DataFrame, rule_records: DataFrame) -> DataFrame:
    """Non-delete changes matched to the rules in force at their commit time, and routed."""
    return rt.route(rt.match_rules(changes, rt.rule_intervals(rule_records)))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routed(_changes(spark, tables_dir), _rule_records(spark, tables_dir))


# --- rules -------------------------------------------------------------------------------

def rules_snapshot_then_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table's records (snapshot reads, then later changes) as envelopes, in seq order."""
    env = c.envelopes(read_table(spark, tables_dir, "rule_changes"))
    env = env.where((F.col("database") == RULE_DATABASE) & (F.col("table_name") == RULE_TABLE))
    return rt.feed_entries(env).select("seq", "type", "commit_ms", "source_table", "operate_type").orderBy("seq")


def parsed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule version with its seven fields (sink_pk defaults to id, sink_extend to '')."""
    return rt.parsed_rules(_rule_records(spark, tables_dir))


def current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules in force after all rule changes are applied."""
    return rt.current_rules(_rule_records(spark, tables_dir)).drop("seq")


def dimension_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension table: text columns, key and table options, from its first valid rule."""
    return rt.dimension_schemas(rt.parsed_rules(_rule_records(spark, tables_dir)))


# --- routing steps -------------------------------------------------------------------------

def matched_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-delete shop change with the rule version in force at its commit time."""
    m = rt.match_rules(_changes(spark, tables_dir), rt.rule_intervals(_rule_records(spark, tables_dir)))
    return m.select("seq", "table_name", "type", "rule_version",
                    F.col("rule.sink_type").alias("sink_type"), F.col("rule.sink_table").alias("sink_table"))


def pruned_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched changes with the after image cut down to the rule's columns."""
    return (_routed(spark, tables_dir).where(F.col("rule").isNotNull())
            .select("seq", "sink_table", "row"))


def routed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes routed to a fact topic."""
    return (_routed(spark, tables_dir).where(F.col("output") == "fact")
            .select("seq", F.col("sink_table").alias("topic"), "row"))


def routed_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes routed to a dimension table, with their key value."""
    return (_routed(spark, tables_dir).where(F.col("output") == "dimension")
            .select("seq", "sink_table", "pk", "row"))


def unrouted_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-delete shop changes no valid rule routes, with the reason."""
    return (_routed(spark, tables_dir).where(F.col("output") == "unrouted")
            .select("seq", "table_name", "type", "reason"))


def route_database_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-delete shop change with its output, sink table and pruned row."""
    return _routed(spark, tables_dir).select("seq", "output", "sink_table", "row")


# --- sinks ---------------------------------------------------------------------------------

def dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all routed dimension changes into keyed tables and read their final state back."""
    root = shared_path(spark, "dimensions")
    keyed.upsert(_routed(spark, tables_dir).where(F.col("output") == "dimension"), root)
    return keyed.read(spark, root).select("sink_table", "pk", "row", "last_seq")


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of every dimension row, one folder per table, and read them back with their validity intervals.

    Versions are numbered across sorted partitions, so a row that changes very often is not one task's work.
    """
    changes = (_routed(spark, tables_dir).where("output = 'dimension' AND pk IS NOT NULL")
               .select("sink_table", "pk", "seq", "row", F.col("commit_ms").alias("valid_from_ms")))
    versions = rank_within(changes, ["sink_table", "pk"], [F.col("seq")], "version")
    following = versions.select("sink_table", "pk", (F.col("version") - 1).alias("version"), F.col("valid_from_ms").alias("valid_to_ms"),
                                F.lit(False).alias("is_current"))
    history = (versions.join(following, ["sink_table", "pk", "version"], "left").withColumn("is_current", F.coalesce("is_current", F.lit(True)))
               .select("sink_table", "pk", "version", "seq", "row", "valid_from_ms", "valid_to_ms", "is_current"))
    root = shared_path(spark, "dimension-history")
    history.write.partitionBy("sink_table").parquet(root)
    return spark.read.schema(history.schema).parquet(root).select(*history.columns)


def dimension_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows that disagree with their source row: it was deleted, or a later change was not routed to them.

    Both rows are compared member by member; null and absent members are alike.
    """
    origin = F.struct("row", "table_name", "row_id", F.col("rule.sink_columns").alias("sink_columns"))
    stored = (_routed(spark, tables_dir).where("output = 'dimension' AND pk IS NOT NULL").groupBy("sink_table", "pk")
              .agg(F.max_by(origin, "seq").alias("o"), F.max("seq").alias("last_seq")).select("sink_table", "pk", "last_seq", "o.*"))
    records = read_for_parsing(spark, tables_dir, "db_changes", ["seq", "topic", "value"])
    source = c.latest_rows(c.envelopes(records, "shop")).select("table_name", F.col("id").alias("row_id"), "row_v", F.col("last_seq").alias("source_seq"))
    both = stored.join(source, ["table_name", "row_id"], "left")
    kept, now = J.object_map(F.parse_json("row")), J.object_map(F.col("row_v"))

    def differs(name):
        return ~J.plain_json(F.try_element_at(kept, name)).eqNullSafe(J.plain_json(F.try_element_at(now, name)))

    stale = F.array_sort(F.array_distinct(F.filter(rt.sink_column_names(F.struct("sink_columns")), differs)))
    finding = F.when(F.col("source_seq").isNull(), "deleted").when(F.size("stale") > 0, "stale")
    return (both.withColumn("stale", stale).withColumn("finding", finding).where("finding IS NOT NULL")
            .select("sink_table", "pk", "finding", F.when(F.col("finding") == "stale", F.array_join("stale", ",")).alias("stale_columns"),
                    "last_seq", "source_seq"))


def write_facts(routed_rows: DataFrame, topics_root: str, default_topic: str = DEFAULT_TOPIC) -> None:
    """Append rows to one folder per topic (``topic=<name>``), keyed by ``seq`` for de-duplication.

    Rows without a topic go to ``default_topic``.
    """
    (routed_rows.select(F.coalesce("topic", F.lit(default_topic)).alias("topic"),
                        F.col("seq").alias("key"), F.col("row").alias("value"))
     .write.mode("append").partitionBy("topic").parquet(topics_root))


def read_topics(spark: SparkSession, topics_root: str) -> DataFrame:
    """Read every topic folder back: topic, key, value."""
    return spark.read.schema("key bigint, value string, topic string").parquet(topics_root)


def write_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write facts and unrouted changes (default topic) by topic, and read back (seq, topic)."""
    rows = _routed(spark, tables_dir).where(F.col("output").isin("fact", "unrouted"))
    root = shared_path(spark, "topics")
    write_facts(rows.select("seq", F.when(F.col("output") == "fact", F.col("sink_table")).alias("topic"), "row"), root)
    back = read_topics(spark, root)
    return back.select(F.col("key").alias("seq"), "topic")


def route_database(spark: SparkSession, changes: DataFrame, rule_records: DataFrame,
                   out_root: str, database: str | None = None) -> DataFrame:
    """The full routing job: facts appended per topic, dimensions upserted, unrouted kept.

    Returns the routed rows (one per change).  Outputs under ``out_root``:
    ``facts/topic=<sink_table>``, ``dimensions`` (keyed tables, latest seq per
    key over all runs) and ``unrouted``.  With ``database`` each dimension table can be read by its name there.
    """
    r = routed(changes, rule_records).cache()
    write_facts(r.where(F.col("output") == "fact").select("seq", F.col("sink_table").alias("topic"), "row"),
                f"{out_root}/facts")
    r.where(F.col("output") == "unrouted").select("seq", "table_name", "type", "reason") \
        .write.mode("append").parquet(f"{out_root}/unrouted")
    keyed.upsert(r.where(F.col("output") == "dimension"), f"{out_root}/dimensions")
    if database:
        keyed.create_views(spark, f"{out_root}/dimensions", rt.dimension_schemas(rt.parsed_rules(rule_records)), database)
    return r.select("seq", "output", "sink_table", "row")
