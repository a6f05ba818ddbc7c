"""Text and file jobs over a landing directory: lines, word counts, packing, table scans.

The input is a files DataFrame (``path, modified_at, length, content``), read
from the landed ``small_files`` table or straight from a directory with
``sources.files.read_directory``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import text as t
from riverbed.session import shared_path
from riverbed.sources import files as fs
from riverbed.sources.tables import read_for_parsing, table_path


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, tables_dir, "small_files", ["path", "modified_at", "length", "content"])


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file, with its path and 1-based line number."""
    return t.lines_of(_files(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each single-space token over all lines of all files."""
    return t.word_counts(t.lines_of(_files(spark, tables_dir)))


def token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total token count over whole-file contents (newlines do not separate tokens)."""
    return t.token_total(_files(spark, tables_dir))


def whole_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file: path, decoded content and byte length."""
    return fs.whole_files(_files(spark, tables_dir))


def combined_lines(spark: SparkSession, tables_dir: str, group_a: str, group_b: str) -> DataFrame:
    """Lines of two groups of files (path prefixes) as one list, repeats kept."""
    lines = t.lines_of(_files(spark, tables_dir))
    a = lines.where(F.col("path").startswith(group_a)).withColumn("source", F.lit("a"))
    b = lines.where(F.col("path").startswith(group_b)).withColumn("source", F.lit("b"))
    return a.unionByName(b).select("source", "path", "line_no", "value")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100,
                     max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with estimated counts.

    ``approx_top_k`` keeps a mergeable frequent-items sketch per task, so no
    shuffle of all distinct words is needed; with ``max_items_tracked`` items
    the count error stays far below 1% of all tokens.
    """
    tokens = t.tokens_of(t.lines_of(_files(spark, tables_dir))).where(F.col("word") != F.lit(""))
    top = tokens.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("e"))
            .select(F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("count")))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, relative error ``rsd``)."""
    tokens = t.tokens_of(t.lines_of(_files(spark, tables_dir)))
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def small_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, empty files, bytes and hidden files per folder, to plan packing."""
    f = _files(spark, tables_dir).select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), "length")
    return f.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty_files"),
        F.sum("length").alias("total_bytes"), F.max("length").alias("max_bytes"),
        F.count(F.when(F.col("name").rlike(r"^[_.]"), 1)).alias("hidden_files"))


# --- jobs that write --------------------------------------------------------------------

def word_count_to_file(files: DataFrame, out_path: str) -> DataFrame:
    """Count tokens and write ``word<TAB>count`` lines sorted by word; refuses an existing folder."""
    counts = t.word_counts(t.lines_of(files))
    t.write_sorted_counts(counts, out_path)
    return counts


def read_sorted_word_file(spark: SparkSession, out_path: str) -> DataFrame:
    """Read a written word file back as (line_no, line) in word order.

    Only ``\\n`` ends a line: a token may hold a carriage return.
    """
    lines = spark.read.option("lineSep", "\n").text(out_path).select(F.col("value").alias("line"))
    # A word may itself hold tabs; the count after the last tab never does.
    keyed = lines.withColumn("_word", F.regexp_extract("line", r"(?s)^(.*)\t[0-9]+\z", 1))
    return t.with_global_index(keyed, ["_word"]).select("line_no", "line")


def sorted_word_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word counts as sorted ``word<TAB>count`` lines and return them read back."""
    out = shared_path(spark, "sorted-word-file")
    word_count_to_file(_files(spark, tables_dir), out)
    return read_sorted_word_file(spark, out)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as a sorted tab-separated file; returns the counts read back."""
    out = shared_path(spark, "word-count")
    word_count_to_file(_files(spark, tables_dir), out)
    back = spark.read.option("lineSep", "\n").text(out)
    parts = (F.regexp_extract("value", r"(?s)^(.*)\t[0-9]+\z", 1),
             F.regexp_extract("value", r"\t([0-9]+)\z", 1))
    return back.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def pack_small_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every file into a new archive version, publish it, and read it back."""
    root = shared_path(spark, "small-file-archive")
    fs.write_archive(_files(spark, tables_dir), root)
    return fs.read_archive(spark, root)


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan an archive packed from the landing files back into (file_name, content) rows."""
    return pack_small_files(spark, tables_dir)


def warehouse_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All id and name rows of the warehouse user table, read through the catalog."""
    fs.register_table(spark, "hive_users", table_path(tables_dir, "hive_users"))
    return fs.read_catalog_table(spark, "hive_users", ("id", "name"))
