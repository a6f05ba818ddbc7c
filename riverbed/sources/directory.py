"""Every file below a directory, hidden and empty ones included.

Spark's own file sources skip names that start with ``_`` or ``.`` and files without bytes.
Here tasks list the folders, one level of the tree after the other, and read the files' bytes.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of file contents that a task gathers before it passes them on; a larger file goes alone.
BATCH_BYTES = 32 << 20


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI.  Without a scheme it lies in the cluster's default store, as for Spark itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub(r"^file:/+", "file:///", store.makeQualified(path).toUri().toString()).rstrip("/")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """One row per file at any depth: ``path`` (below ``directory``, from its first slash), ``modified_at``, ``length``.

    A folder is listed by one task.  The listing is checkpointed, so later steps see the same files.
    """
    root = full_uri(spark, directory)

    def children(batches):
        store, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(pafs.FileSelector(base + folder))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path[len(base):] for f in found], pa.string()),
                    pa.array([f.type == pafs.FileType.Directory for f in found], pa.bool_()),
                    pa.array([(f.mtime_ns or 0) // 1000 for f in found], pa.int64()),
                    pa.array([f.size for f in found], pa.int64())], names=["path", "folder", "modified", "length"])

    folders, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not folders.isEmpty():
        level = folders.repartition("path").mapInArrow(children, "path string, folder boolean, modified long, length long").checkpoint()
        folders, found = level.where("folder").select("path"), level.where("NOT folder")
        files = found if files is None else files.unionByName(found)
    return files.select("path", F.timestamp_micros("modified").alias("modified_at"), "length")


def with_content(files: DataFrame, directory: str) -> DataFrame:
    """Add ``content``, the bytes of each file that ``list_files`` found in ``directory``."""
    root = full_uri(files.sparkSession, directory)

    def read(batches):
        store, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            start = size = 0
            contents = []
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(base + path) as data:
                    contents.append(data.read())
                size += len(contents[-1])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([*batch.slice(start, len(contents)).columns, pa.array(contents, pa.binary())],
                                                     names=[*batch.schema.names, "content"])
                    start, size, contents = start + len(contents), 0, []
            if contents:
                yield pa.RecordBatch.from_arrays([*batch.slice(start).columns, pa.array(contents, pa.binary())],
                                                 names=[*batch.schema.names, "content"])

    return files.mapInArrow(read, files.withColumn("content", F.lit(b"")).schema)
