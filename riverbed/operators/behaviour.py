"""Behaviour-log refinement: quarantine, new-visitor correction and the start/page/display split.

Input lines carry ``seq`` (arrival position), ``value`` (the JSON text) and
optionally ``arrived_at``.  Each line is parsed once into a VARIANT; every
later rule reads that value, so JSON kinds are exact and unknown members
survive into the written records.

Line classes, first match wins:

* ``not_object``   -- the whole line is not one standard JSON object;
* ``missing_mid``  -- ``common.mid`` is absent, null or not a string;
* ``bad_displays`` -- not a start line, ``displays`` present, not null, not an array;
* ``missing_page`` -- not a start line, non-empty ``displays`` but ``page`` not an object.

A start line has ``start`` present, not null and not the empty string.  Every
other clean line is a page line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.functions.numbers import timestamp_day, unix_day_ms

DIRTY, START, PAGE, DISPLAY = "dirty", "start", "page", "display"

# The row type of ``split``: one element per output row of a line.
_OUTPUT_ROWS = ("array<struct<stream:string,seq:bigint,pos:int,mid:string,is_new:string,"
                "page_id:string,reason:string,record:string>>")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc`` (the line as a VARIANT object, or NULL) and the fields the split reads."""
    doc = F.when(J.starts_object("value"), J.parse_whole("value"))
    parsed = J.with_parsed(lines, doc, "doc")
    start = J.member(F.col("doc"), "$.start")
    displays = J.member(F.col("doc"), "$.displays")
    page = J.member(F.col("doc"), "$.page")
    is_start = ~J.is_null_or_absent(start) & (F.to_json(start) != F.lit('""'))
    displays_arr = J.array_of(displays)
    mid = J.text_of(J.member(F.col("doc"), "$.common.mid"))
    reason = (F.when(F.col("doc").isNull(), F.lit("not_object"))
              .when(mid.isNull(), F.lit("missing_mid"))
              .when(~is_start & ~J.is_null_or_absent(displays) & displays_arr.isNull(),
                    F.lit("bad_displays"))
              .when(~is_start & (F.coalesce(F.size(displays_arr), F.lit(0)) > 0)
                    & ~F.coalesce(J.kind(page) == F.lit("object"), F.lit(False)),
                    F.lit("missing_page")))
    is_new = J.member(F.col("doc"), "$.common.is_new")
    return parsed.select(
        "*",
        reason.alias("reason"),
        mid.alias("mid"),
        J.scalar_text(is_new).alias("is_new_in"),
        F.coalesce(J.text_of(is_new) == F.lit("1"), F.lit(False)).alias("claim"),
        is_start.alias("is_start"),
        J.scalar_text(J.member(F.col("doc"), "$.page.page_id")).alias("page_id"),
        J.scalar_text(J.member(F.col("doc"), "$.page.last_page_id")).alias("last_page_id"),
        displays_arr.alias("displays_arr"),
        J.integer_of(J.member(F.col("doc"), "$.ts")).alias("ts_ms"))


def event_day(parsed: DataFrame) -> Column:
    """UTC day of ``ts`` (epoch ms) when it is a JSON integer, else of ``arrived_at``."""
    return F.coalesce(unix_day_ms(F.col("ts_ms")), timestamp_day(F.col("arrived_at")))


def dirty(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def clean(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def first_claims(clean_lines: DataFrame) -> DataFrame:
    """The seq of each device's first ``is_new = "1"`` claim.

    ``min`` is computed partially before the shuffle, so a device holding a
    large share of all lines still sends one row per task.
    """
    return (clean_lines.where(F.col("claim")).groupBy("mid")
            .agg(F.min("seq").alias("seq"))
            .select("seq", F.lit(True).alias("kept")))


def mark_first_claims(lines: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Add ``kept`` (true on each device's first claim, else NULL) to parsed ``lines``.

    Only claim lines can change, so only they are joined to the first-claim
    seqs, on ``seq`` (unique and evenly spread), never on the skewed device
    id.  All other lines keep their partitions: the bulk of the log is not
    shuffled for the correction.
    """
    claims = lines.where(F.col("claim")).join(first_claims(clean_lines), "seq", "left")
    others = lines.where(~F.col("claim")).withColumn("kept", F.lit(None).cast("boolean"))
    return claims.unionByName(others)


def correct_new_visitor(clean_lines: DataFrame) -> DataFrame:
    """Add ``is_new``: the first claim per device keeps "1", later claims become "0".

    Other values pass through unchanged and are not claims.
    """
    marked = mark_first_claims(clean_lines, clean_lines)
    is_new = (F.when(F.col("claim") & F.col("kept").isNotNull(), F.lit("1"))
              .when(F.col("claim"), F.lit("0"))
              .otherwise(F.col("is_new_in")))
    return marked.withColumn("is_new", is_new).drop("kept")


def corrected_record(df: DataFrame) -> Column:
    """The line's JSON with ``common.is_new`` corrected; unchanged lines are kept verbatim."""
    flipped = F.col("claim") & (F.col("is_new") == F.lit("0"))
    common = J.object_map(J.member(F.col("doc"), "$.common"))
    new_common = F.to_variant_object(J.put(common, "is_new", F.lit("0")))
    rewritten = F.to_json(J.put(J.object_map(F.col("doc")), "common", new_common))
    return F.when(flipped, rewritten).otherwise(F.col("value"))


def displays_of(page_rows: DataFrame) -> DataFrame:
    """One row per object element of a page line's ``displays``, with 1-based ``pos``."""
    exploded = page_rows.select("seq", "doc", "page_id", "mid",
                                F.posexplode("displays_arr").alias("p", "e"))
    elem = F.col("e")
    return (exploded.where(J.kind(elem) == F.lit("object"))
            .select("seq", (F.col("p") + 1).cast("int").alias("pos"), "page_id", "mid", "doc", "e",
                    J.scalar_text(J.member(elem, "$.item")).alias("item"),
                    J.scalar_text(J.member(elem, "$.item_type")).alias("item_type"),
                    J.scalar_text(J.member(elem, "$.display_type")).alias("display_type"),
                    F.try_variant_get(elem, "$.order", "bigint").alias("display_order")))


def display_record(displays: DataFrame) -> Column:
    """A display element as JSON with ``page_id`` set to its page's ``page.page_id``."""
    parent_page_id = J.member(F.col("doc"), "$.page.page_id")
    return F.to_json(J.put(J.object_map(F.col("e")), "page_id", parent_page_id))


def split(lines: DataFrame, with_records: bool = True) -> DataFrame:
    """All four outputs in one DataFrame, tagged by ``stream``.

    Columns: stream, seq, pos, mid, is_new, page_id, reason, record (the text
    to write: the dirty line verbatim, the corrected start/page object, or the
    display element with its page id).  Each line is turned into its output
    rows by one ``explode``, so one pass over the input feeds every output and
    a writer can ``partitionBy("stream")``.
    """
    parsed = parse_lines(lines)
    marked = mark_first_claims(parsed, clean(parsed))
    is_new = F.when(F.col("claim") & F.col("kept").isNotNull(), F.lit("1")) \
        .when(F.col("claim"), F.lit("0")).otherwise(F.col("is_new_in"))
    return outputs(marked.withColumn("is_new", F.when(F.col("reason").isNull(), is_new)), with_records)


def outputs(marked: DataFrame, with_records: bool = True) -> DataFrame:
    """Output rows of parsed lines that already carry their corrected ``is_new``.

    ``with_records=False`` leaves ``record`` NULL, for reports that only need
    the row fields and should not pay for re-serialising JSON.
    """
    is_clean = F.col("reason").isNull()
    null_text = F.lit(None).cast("string")
    is_page = is_clean & ~F.col("is_start")
    event = F.struct(
        F.when(~is_clean, F.lit(DIRTY)).when(F.col("is_start"), F.lit(START))
        .otherwise(F.lit(PAGE)).alias("stream"),
        F.col("seq"), F.lit(0).alias("pos"),
        F.when(is_clean, F.col("mid")).alias("mid"), F.col("is_new"),
        F.when(is_page, F.col("page_id")).alias("page_id"), F.col("reason"),
        (F.when(is_clean, corrected_record(marked)).otherwise(F.col("value")) if with_records
         else null_text).alias("record"))
    parent_page_id = J.member(F.col("doc"), "$.page.page_id")

    def one_display(e, i):
        return F.when(J.kind(e) == F.lit("object"), F.struct(
            F.lit(DISPLAY).alias("stream"), F.col("seq"), (i + 1).cast("int").alias("pos"),
            null_text.alias("mid"), null_text.alias("is_new"), F.col("page_id"),
            null_text.alias("reason"),
            (F.to_json(J.put(J.object_map(e), "page_id", parent_page_id)) if with_records
             else null_text).alias("record")))

    shown = F.filter(F.transform("displays_arr", one_display), lambda x: x.isNotNull())
    rows = F.concat(F.array(event), F.when(is_page & F.col("displays_arr").isNotNull(), shown)
                    .otherwise(F.array().cast(_OUTPUT_ROWS)))
    return marked.select(F.explode(rows).alias("o")).select("o.*")
