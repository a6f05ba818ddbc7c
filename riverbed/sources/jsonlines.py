"""JSON-lines logs read with an explicit all-text schema.

Fields are declared as strings, so a number written as text (``"gold":"10"``)
keeps its exact text and a JSON number is kept as written; typed columns are
derived afterwards with explicit rules.  Nothing is inferred from samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, fields: Sequence[str],
                    on_malformed: str = "fail", report_path: str | None = None) -> DataFrame:
    """Read one JSON object per line, keeping ``fields`` as text.

    ``on_malformed``: ``"fail"`` stops the job on the first malformed line;
    ``"report"`` writes malformed lines (verbatim) to ``report_path`` and
    returns only the good ones.
    """
    schema = StructType([StructField(f, StringType(), True) for f in fields])
    if on_malformed == "fail":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    if on_malformed != "report":
        raise ValueError("on_malformed must be 'fail' or 'report'")
    if report_path is None:
        raise ValueError("report_path is required when on_malformed='report'")
    with_corrupt = StructType([*schema.fields, StructField(_CORRUPT, StringType(), True)])
    raw = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT).json(path))
    # Spark refuses queries that reference only the corrupt column of an uncached scan.
    raw = raw.checkpoint() if spark.sparkContext.getCheckpointDir() else raw.cache()
    raw.where(F.col(_CORRUPT).isNotNull()).select(F.col(_CORRUPT).alias("value")) \
        .write.mode("errorifexists").text(report_path)
    return raw.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT)
