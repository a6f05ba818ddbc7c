"""Rule-driven routing of change envelopes to fact topics and dimension tables.

Rules live in a configuration table whose own change records (same JSON shape
as data changes) carry seven text fields.  Field names match ignoring case and
underscores (``sourceTable`` = ``source_table``); values are trimmed.

The rules in force at any time come from replaying those records in seq
order.  Each rule key ``(source_table, operate_type)`` gets validity intervals
``[valid_from_ms, valid_to_ms)``, and every change is matched to the one
interval of its key that contains its commit time -- an as-of lookup that
never forms change x rule pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions import json as J

RULE_FIELDS = ("source_table", "operate_type", "sink_type", "sink_table",
               "sink_columns", "sink_pk", "sink_extend")
# A dimension table name: a letter or underscore, then letters, digits or underscores.
VALID_TABLE = r"^[A-Za-z_][A-Za-z0-9_]*(?![\s\S])"


def _field(names: Column, values: Column, name: str) -> Column:
    """A rule field by name among normalised member names (first match); text, trimmed."""
    at = F.array_position(names, F.lit(name.replace("_", "").lower()))
    return F.trim(J.scalar_text(F.when(at > 0, F.element_at(values, at.cast("int")))))


def rule_image(image: Column) -> Column:
    """The seven fields of a rule image as a struct (NULL image gives NULL).

    Member names are normalised once per image (lower case, no underscores);
    ``map_keys`` and ``map_values`` list the members in the same order.
    """
    members = J.object_map(image)
    names = F.transform(F.map_keys(members), lambda k: F.lower(F.regexp_replace(k, "_", "")))
    values = F.map_values(members)
    return F.when(~J.is_null_or_absent(image),
                  F.struct(*[_field(names, values, f).alias(f) for f in RULE_FIELDS]))


def rule_records(env: DataFrame) -> DataFrame:
    """Rule change envelopes with ``before_rule`` and ``after_rule`` structs."""
    return env.select("seq", "type", "commit_ms",
                      rule_image(F.col("before_v")).alias("before_rule"),
                      rule_image(F.col("after_v")).alias("after_rule"))


def with_defaults(rule: Column) -> Column:
    """NULL sink_pk means ``id``; NULL sink_extend means the empty string."""
    return F.struct(*[
        (F.coalesce(rule[f], F.lit("id")) if f == "sink_pk"
         else F.coalesce(rule[f], F.lit("")) if f == "sink_extend" else rule[f]).alias(f)
        for f in RULE_FIELDS])


def parsed_rules(records: DataFrame) -> DataFrame:
    """Every rule version: seq plus the seven fields, defaults applied."""
    return (records.where(F.col("after_rule").isNotNull())
            .select("seq", with_defaults(F.col("after_rule")).alias("r")).select("seq", "r.*"))


def rule_events(records: DataFrame) -> DataFrame:
    """Set / retire events per rule key, in replay order.

    read and insert set the after key; update retires the before key, then
    sets the after key; delete retires the before key.  ``step`` orders the
    retire before the set of one record.
    """
    retire = F.struct(F.lit(0).alias("step"), F.col("before_rule.source_table").alias("source_table"),
                      F.col("before_rule.operate_type").alias("operate_type"),
                      F.lit(None).cast(records.schema["after_rule"].dataType).alias("rule"))
    put = F.struct(F.lit(1).alias("step"), F.col("after_rule.source_table").alias("source_table"),
                   F.col("after_rule.operate_type").alias("operate_type"),
                   with_defaults(F.col("after_rule")).alias("rule"))
    t = F.col("type")
    events = F.array(
        F.when(t.isin("update", "delete") & F.col("before_rule").isNotNull(), retire),
        F.when(t.isin("read", "insert", "update") & F.col("after_rule").isNotNull(), put))
    return (records.select("seq", "commit_ms", F.explode(events).alias("e"))
            .where(F.col("e").isNotNull())
            .select("seq", "commit_ms", "e.step", "e.source_table", "e.operate_type", "e.rule"))


def current_rules(records: DataFrame) -> DataFrame:
    """The rule per key after replaying every record: one row per key holding a rule, with the seq of the record that set it."""
    ev = rule_events(records)
    last = (ev.groupBy("source_table", "operate_type")
            .agg(F.max_by(F.struct("seq", "rule"), F.struct("seq", "step")).alias("last")))
    return last.where(F.col("last.rule").isNotNull()).select("last.seq", "last.rule.*")


def feed_entries(env: DataFrame) -> DataFrame:
    """Rule change envelopes with the fields of the after image, or of the before image where there is none."""
    image = F.coalesce(F.col("after_rule"), F.col("before_rule"))
    return rule_records(env).select("seq", "type", "commit_ms", *[image[f].alias(f) for f in RULE_FIELDS])


def rule_intervals(records: DataFrame) -> DataFrame:
    """Validity intervals of every rule version per key (open end = NULL).

    Records are replayed in ``seq`` order: of those committed by some time, the one
    with the largest ``seq`` holds.  A version that a later record had overtaken
    before it was committed gets an empty interval.
    """
    ev = rule_events(records)
    later = (Window.partitionBy("source_table", "operate_type").orderBy(F.desc("seq"), F.desc("step"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return (ev.withColumn("valid_to_ms", F.min("commit_ms").over(later))
            .where(F.col("rule").isNotNull())
            .select("source_table", "operate_type", F.col("commit_ms").alias("valid_from_ms"),
                    "valid_to_ms", F.col("seq").alias("rule_version"), "rule"))


def match_rules(changes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Attach to each change the rule in force for its table and type at its commit time.

    Changes without a rule keep NULL rule columns.  Each change lies in at
    most one interval of its key, so the join adds no rows.
    """
    iv = intervals
    cond = ((changes["table_name"] == iv["source_table"]) & (changes["type"] == iv["operate_type"])
            & (iv["valid_from_ms"] <= changes["commit_ms"])
            & (iv["valid_to_ms"].isNull() | (changes["commit_ms"] < iv["valid_to_ms"])))
    return changes.join(iv, cond, "left").drop("source_table", "operate_type", "valid_from_ms",
                                               "valid_to_ms")


def sink_column_names(rule: Column) -> Column:
    return F.transform(F.split(rule["sink_columns"], ","), lambda c: F.trim(c))


def prune_row(after: Column, rule: Column) -> Column:
    """The after image restricted to the rule's column names (case-sensitive), as JSON text."""
    names = sink_column_names(rule)
    kept = F.map_filter(J.object_map(after), lambda k, _v: F.array_contains(names, k))
    return F.to_json(F.coalesce(kept, F.create_map().cast("map<string,variant>")))


def route(matched: DataFrame) -> DataFrame:
    """Decide the output of each matched change.

    Adds ``output`` (fact, dimension or unrouted), ``reason`` (for unrouted),
    ``sink_table``, ``pk`` (dimension key value as text) and ``row``.
    """
    rule = F.col("rule")
    names = sink_column_names(rule)
    has_rule = rule.isNotNull()
    kind = rule["sink_type"]
    good_table = F.coalesce(rule["sink_table"].rlike(VALID_TABLE), F.lit(False))
    good_key = F.coalesce(F.array_contains(names, rule["sink_pk"]), F.lit(False))
    reason = (F.when(~has_rule, F.lit("no_rule"))
              .when(kind == F.lit("kafka"), F.lit(None))
              .when(~kind.eqNullSafe(F.lit("hbase")), F.lit("unsupported_sink"))
              .when(~good_table, F.lit("bad_table"))
              .when(~good_key, F.lit("bad_key")))
    output = (F.when(reason.isNotNull(), F.lit("unrouted"))
              .when(kind == F.lit("kafka"), F.lit("fact")).otherwise(F.lit("dimension")))
    pk_value = J.scalar_text(F.try_element_at(J.object_map(F.col("after_v")), rule["sink_pk"]))
    return matched.select(
        "*", output.alias("output"), reason.alias("reason"),
        rule["sink_table"].alias("sink_table"),
        F.when(output == F.lit("dimension"), pk_value).alias("pk"),
        F.when(has_rule, prune_row(F.col("after_v"), rule)).alias("row"))


def dimension_schemas(rules: DataFrame) -> DataFrame:
    """Per dimension table, the schema fixed by its first valid rule version (by seq)."""
    names = F.transform(F.split("sink_columns", ","), lambda c: F.trim(c))
    ok = ((F.col("sink_type") == F.lit("hbase")) & F.col("sink_table").rlike(VALID_TABLE)
          & F.array_contains(names, F.col("sink_pk")))
    first = (rules.where(ok).groupBy("sink_table")
             .agg(F.min_by(F.struct(F.array_join(names, ",").alias("columns"),
                                    F.col("sink_pk").alias("pk"),
                                    F.col("sink_extend").alias("extend")), F.col("seq")).alias("s")))
    return first.select("sink_table", "s.columns", "s.pk", "s.extend")
