"""Local-list source, delimited writer and preview: exact round trips on small built rows."""

import glob
import os

from riverbed.sources.console import from_values, preview, write_delimited


def test_from_values_round_trip(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    df = from_values(spark, values)
    assert sorted(r["value"] for r in df.collect()) == values
    assert df.agg({"value": "sum"}).first()[0] == 55
    pairs = from_values(spark, [("a", 1), ("b", None)], "k string, v long")
    assert sorted(pairs.collect(), key=lambda r: r["k"]) == [("a", 1), ("b", None)]


def test_write_delimited_sorted(spark, tmp_tables):
    df = spark.createDataFrame([("pear", 2), ("apple", None), ("", 5), ("Zed", 1)], "word string, count long")
    out = os.path.join(tmp_tables, "counts")
    write_delimited(df, out, ["word", "count"], order_by=["word"])
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert lines == ["\t5", "Zed\t1", "apple\t", "pear\t2"]


def test_preview_prints_label(spark, capsys):
    preview(from_values(spark, [7]), "sample")
    out = capsys.readouterr().out
    assert out.startswith("sample>") and "7" in out
