"""Lines, tokens and word counts over files DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.text import decode_utf8, space_tokens, text_lines
from riverbed.sources.console import write_delimited


def lines_of(files: DataFrame) -> DataFrame:
    """One row per text line: path, 1-based line_no, value."""
    return (files.select("path", F.posexplode(text_lines(decode_utf8("content"))))
            .select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    F.col("col").alias("value")))


def tokens_of(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per single-space token of each line."""
    return lines.select(F.explode(space_tokens(col)).alias("word"))


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences per distinct token (exact text); counted partially before the shuffle."""
    return tokens_of(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_total(files: DataFrame) -> DataFrame:
    """All tokens over whole-file contents, where newlines do not separate tokens."""
    return files.agg(F.coalesce(F.sum(F.size(space_tokens(decode_utf8("content")))),
                                F.lit(0)).cast("bigint").alias("tokens"))


def with_global_index(df: DataFrame, order_cols, index_col: str = "line_no") -> DataFrame:
    """Number rows 1, 2, ... in ``order_cols`` order without a single-task window.

    The rows are range-sorted; each sorted partition is counted (one small row
    per partition), the prefix sums give each partition's offset, and the
    offsets are joined back by partition id.
    """
    sorted_df = (df.orderBy(*order_cols)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    # Counted and then read again: keep the sorted rows so both passes see the same layout.
    sorted_df = sorted_df.cache()
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
            .withColumn(index_col, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off", "_m0"))


def write_sorted_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines sorted by word in UTF-8 byte order; the folder must not exist."""
    write_delimited(counts, path, ["word", "count"], "\t", order_by=["word"])
