"""Columnar tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Callers select the columns they need right after this call, so Catalyst
    prunes the Parquet read schema and pushes their filters into the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_for_parsing(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read the named columns of a table whose rows are parsed next."""
    return read_table(spark, tables_dir, name).select(*columns)
