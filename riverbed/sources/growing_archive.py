"""An archive that grows run by run: each run adds the files of a directory that no earlier run packed.

A run writes a folder of its own with ``names`` (Parquet) and ``files`` (a SequenceFile of file
name and content).  It counts once its pointer file ``RUN-<number>`` exists.  Nothing that an
earlier run wrote is touched, and a failed run leaves the archive as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import decode_utf8
from riverbed.sources import directory as d
from riverbed.sources import versions

_PREFIX = "RUN-"
_TEXT = "org.apache.hadoop.io.Text"


def _runs(spark: SparkSession, archive_root: str) -> list[str]:
    """Folders of the finished runs, oldest first."""
    return [versions.read_text(spark, f"{archive_root.rstrip('/')}/{name}") for name in versions.pointers(spark, archive_root, _PREFIX)]


def pack_new_files(spark: SparkSession, directory: str, archive_root: str) -> int:
    """Pack the files that are new in ``directory`` since the last run; returns how many there were.

    A file is known by its path: one that changes after it was packed is not packed again.
    Only new files are opened.  Runs on one archive must follow each other.
    """
    earlier = _runs(spark, archive_root)
    new = d.list_files(spark, directory)
    if earlier:
        new = new.join(spark.read.parquet(*[f"{run}/names" for run in earlier]), "path", "left_anti")
    run = versions.new_version_path(archive_root)
    new.withColumn("run", F.lit(len(earlier) + 1)).write.parquet(f"{run}/names")
    names = spark.read.parquet(f"{run}/names")
    count = names.count()
    if count:
        files = d.with_content(names.select("path").repartition("path"), directory).select("path", decode_utf8("content"))
        files.rdd.map(tuple).saveAsSequenceFile(f"{run}/files")
        versions.write_text(spark, f"{archive_root.rstrip('/')}/{_PREFIX}{len(earlier) + 1:09d}", run)
    return count


def read_packed_files(spark: SparkSession, archive_root: str) -> DataFrame:
    """Every packed file: file_name, content (bad bytes as U+FFFD) and the run that packed it."""
    runs = _runs(spark, archive_root)
    if not runs:
        return spark.createDataFrame([], "file_name string, content string, run int")
    records = spark.sparkContext.sequenceFile(",".join(f"{run}/files" for run in runs), _TEXT, _TEXT)
    names = spark.read.parquet(*[f"{run}/names" for run in runs]).select(F.col("path").alias("file_name"), "run")
    return spark.createDataFrame(records, "file_name string, content string").join(names, "file_name")
