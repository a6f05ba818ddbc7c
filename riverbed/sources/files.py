"""Landing-directory files, SequenceFile archives and warehouse tables.

A *files* DataFrame has one row per file: ``path string, modified_at timestamp,
length bigint, content binary``.  A landed table and a live directory are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import decode_utf8
from riverbed.sources import versions
from riverbed.sources.directory import list_files, with_content


def read_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Every file below a directory as a files DataFrame, hidden and empty ones included.

    ``path`` starts at the slash after ``directory``.
    """
    return with_content(list_files(spark, directory), directory)


def whole_files(files: DataFrame) -> DataFrame:
    """One row per file: path, content decoded as UTF-8 (U+FFFD for bad bytes), byte length."""
    return files.select("path", decode_utf8("content").alias("content"),
                        F.col("length").alias("bytes"))


def write_archive(files: DataFrame, archive_root: str, num_files: int | None = None) -> str:
    """Pack files into a SequenceFile of (file name, content) ``Text`` records.

    Each call writes a complete new version below ``archive_root`` and only then
    publishes it (see ``sources.versions``), so a failed or interrupted run
    leaves the previous archive in force.  Every task writes a part of its own;
    ``num_files`` merges parts where fewer, larger ones are wanted.  Returns the version path.
    """
    spark = files.sparkSession
    version = versions.new_version_path(archive_root)
    records = whole_files(files).select("path", "content")
    records = records.coalesce(num_files) if num_files else records
    (records.rdd.map(lambda r: (r[0], r[1] if r[1] is not None else ""))
     .saveAsSequenceFile(version))
    versions.publish(spark, archive_root, version)
    return version


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Scan the current archive back into ``file_name, content`` rows."""
    rdd = spark.sparkContext.sequenceFile(versions.current(spark, archive_root),
                                          "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "file_name string, content string")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose a Parquet dataset under a catalog name for this session."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def read_catalog_table(spark: SparkSession, name: str, columns=("id", "name")) -> DataFrame:
    """Scan a catalog table, keeping the named columns exactly as stored."""
    return spark.table(name).select(*columns)


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower: int, upper: int, num_partitions: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a remote database table in ``num_partitions`` parallel range reads."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties or {})
