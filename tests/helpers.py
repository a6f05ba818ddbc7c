"""Comparison helpers: run reference SQL in DuckDB and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canonical_json(text):
    """Parsed JSON with null members dropped and numbers as exact decimals."""
    if text is None:
        return None

    def strip(v):
        if isinstance(v, dict):
            return {k: strip(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [strip(x) for x in v]
        return v

    value = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    return json.dumps(strip(value), sort_keys=True, default=lambda d: format(d.normalize(), "f"))


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col:
        return canonical_json(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], c in json_cols) for c in cols))
    return cols, out


def assert_same(spark_df, tables_dir, sql, json_cols=()):
    cols, srows = rows_of(spark_df, json_cols)
    dcols, drows = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    drows = [tuple(_norm(v, c in json_cols) for c, v in zip(dcols, r)) for r in drows]
    sc, dc = Counter(srows), Counter(drows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:10]
        only_d = list((dc - sc).elements())[:10]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} duckdb rows\n"
                             f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(srows)
