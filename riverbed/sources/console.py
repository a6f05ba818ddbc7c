"""Small-edge helpers: distribute a local list, write delimited text, and preview rows.

These are the thin ends of a job: a list already held by the caller becomes a
DataFrame, a result becomes ``key<sep>value`` text files, and a batch or stream
prints a labelled sample while a job is developed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def from_values(spark: SparkSession, values: Iterable, schema: str = "value long") -> DataFrame:
    """A DataFrame over a list the caller already holds (one column, or tuples for several)."""
    rows = [v if isinstance(v, tuple) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)


def write_delimited(df: DataFrame, path: str, columns: Sequence[str], sep: str = "\t",
                    order_by: Sequence[str] = ()) -> None:
    """Write one ``col1<sep>col2...`` text line per row; the target folder must not exist.

    NULL fields are written as empty text.  With ``order_by`` the files are
    globally sorted (range-partitioned, part files in key order).
    """
    if order_by:
        df = df.orderBy(*order_by)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("errorifexists").text(path)


def preview(df: DataFrame, label: str | None = None, rows: int = 20) -> StreamingQuery | None:
    """Print a labelled sample of a batch DataFrame, or start a console sink for a stream."""
    if df.isStreaming:
        writer = df.writeStream.format("console").option("truncate", "false").option("numRows", rows)
        return writer.queryName(label).start() if label else writer.start()
    if label:
        print(f"{label}>")
    df.show(rows, truncate=False)
    return None
