"""Count the tokens of each document in flat token files that have no index.

Such a file is one run of fixed-width little-endian token ids, with a separator
id after each document.  Files are cut into blocks that tasks read by byte range,
so one huge file spreads over the cluster.  Each block is searched for separators
with one vectorised comparison.  A document that crosses a block border is stitched
by a prefix scan over one summary row per block, never over the documents.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import saved

BLOCK_BYTES = 4 << 20


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds ``path`` (a URI or a plain shared path), and the path inside it."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


_BLOCK = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("block", T.LongType()),
    T.StructField("first_token", T.LongType()), T.StructField("tokens", T.LongType()),
    T.StructField("ends", T.ArrayType(T.LongType()))])


def scan_blocks(spark: SparkSession, folder: str, separator: int, token_bytes: int = 2,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block: its first token's position, its token count, and the positions of its separators.

    An incomplete token at a file's end is ignored.  Empty files have no block.
    """
    width = f"<u{token_bytes}"
    step = max(1, block_bytes // token_bytes)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select("path", F.expr(f"length div {token_bytes}").alias("size")).where("size > 0"))
    blocks = (files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(size - 1) div {step}")))
                           .alias("block")).repartition("path", "block"))

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * step
                count = min(step, row["size"] - first)
                store, path = file_system(row["path"])
                with store.open_input_file(path) as data:
                    tokens = np.frombuffer(data.read_at(count * token_bytes, first * token_bytes), width)
                ends = np.flatnonzero(tokens == separator) + first
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["path"]]), pa.array([row["block"]]), pa.array([first]), pa.array([count]),
                    pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))],
                    names=_BLOCK.names)

    return blocks.mapInArrow(scan, _BLOCK)


def count_tokens(spark: SparkSession, folder: str, separator: int, token_bytes: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return path, document (its place in the file, from 0), first_token and n_tokens, without separators.

    Two separators in a row enclose an empty document of 0 tokens.  Tokens after
    the last separator are a last document; if there are none, there is no such document.
    """
    blocks = saved(scan_blocks(spark, folder, separator, token_bytes, block_bytes), "token-blocks")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    carried = blocks.select("path", "block", "first_token", "tokens", F.size("ends").alias("found"),
                            F.get("ends", F.size("ends") - 1).alias("last_end")).select(
        "path", "block",
        F.coalesce(F.max("last_end").over(earlier), F.lit(-1)).alias("previous_end"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents_before"),
        F.max(F.col("first_token") + F.col("tokens")).over(whole).alias("file_tokens"),
        F.max("block").over(whole).alias("last_block"))
    stitched = blocks.select("path", "block", "ends").join(carried, ["path", "block"])
    # After the last block, the end of the file closes an open document.
    closing = F.when((F.col("block") == F.col("last_block"))
                     & (F.coalesce(F.get("ends", F.size("ends") - 1), "previous_end") < F.col("file_tokens") - 1),
                     F.array("file_tokens")).otherwise(F.array().cast("array<bigint>"))
    ends = F.concat("ends", closing)
    begins = F.transform(F.concat(F.array("previous_end"), ends), lambda end: end + 1)
    each = (stitched.select("path", "documents_before", begins.alias("begins"), ends.alias("ends"))
            .select("path", "documents_before", F.posexplode(F.arrays_zip("begins", "ends")).alias("nth", "at"))
            .where("at.ends IS NOT NULL"))
    return each.select("path", (F.col("documents_before") + F.col("nth")).alias("document"),
                       F.col("at.begins").alias("first_token"), (F.col("at.ends") - F.col("at.begins")).alias("n_tokens"))
