"""Clean a corpus for training: language, near copies, repeated passages, benchmark leaks, tokens.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and returns
what it keeps; the result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import bpe, decontamination, language, near_duplicates, repeated_passages
from riverbed.llm.common import saved
from riverbed.sources.tables import read_table


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a single letter, for which no language can be told.

    Where ``lang`` is null, the network's answer is filled in; given values stay.  If no
    document has a language to learn from, ``lang`` stays null.
    """
    model = language.fit_documents(docs.select("doc_id", "text", "lang"))
    found = language.identify(docs.where(language.has_letters("text")), model, language_col="_language", score_col="_score")
    told = F.nullif(F.col("_language"), F.lit(language.UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """Add ``_row``, a number of its own for each row: ``doc_id`` where that is unique, else the place in its order.

    Ids repeat when a file is ingested twice or a page is crawled again.  The places are
    saved, as they could differ each time they are worked out.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return saved(docs.sort(F.asc_nulls_last("doc_id")).withColumn("_row", F.monotonically_increasing_id()), name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group whose five-word shingles overlap by 80 % or more, also where rows share an id."""
    rows = with_row_ids(docs, "near-copy-rows")
    groups = near_duplicates.near_duplicates(rows, id_col="_row")
    return rows.join(groups.where("NOT kept").select("_row"), "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand elsewhere too; drop documents of which nothing is left.

    A cut through a character of several bytes leaves a replacement mark, which goes as well.
    """
    left = repeated_passages.remove_repeats(with_row_ids(docs, "passage-rows"), id_col="_row")
    cut = F.size("removed") > 0
    text = F.when(cut, F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("�"), F.lit(""))).otherwise(F.col("text"))
    return (left.withColumn("text", text).where(~cut | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark item, and no others that share their id."""
    rows = with_row_ids(docs, "leak-rows")
    leaks = decontamination.find_items(rows, read_table(spark, tables_dir, "benchmark"), id_col="_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids that training reads."""
    return bpe.encode_texts(docs, bpe.Vocabulary.read())


STAGES = [("language", keep_known_language), ("near_copies", drop_near_copies),
          ("repeated_passages", cut_repeated_passages), ("benchmark_leaks", drop_benchmark_leaks),
          ("tokens", encode_tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
