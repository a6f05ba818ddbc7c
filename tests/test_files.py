import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from riverbed.functions.text import space_tokens, text_lines
from riverbed.plans import files, files_sql
from tests.helpers import assert_same


def _java_split(s):
    """What String.split(" ") returns: trailing empty tokens dropped, "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _lines(text):
    if text == "":
        return []
    if text.endswith("\n"):
        text = text[:-1]
    return text.split("\n")


@pytest.fixture(scope="module")
def landed(sf01):
    table = pq.read_table(os.path.join(sf01, "small_files.parquet")).to_pylist()
    return [(r["path"], r["content"].decode("utf-8", "replace"), r["length"]) for r in table]


def test_tokenizer_edge_cases(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"], "": [""], "  ": [],
             "a\tb": ["a\tb"], "a \t": ["a", "\t"], "x\r": ["x\r"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", space_tokens("v").alias("t")).collect()}
    assert got == cases


def test_line_splitting(spark):
    cases = {"": [], "a": ["a"], "a\n": ["a"], "a\n\n": ["a", ""], "a\r\nb": ["a\r", "b"], "\n": [""]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", text_lines("v").alias("t")).collect()}
    assert got == cases


def test_read_text_lines(spark, sf01, landed):
    want = Counter((p, i + 1, line) for p, c, _ in landed for i, line in enumerate(_lines(c)))
    got = Counter(tuple(r) for r in files.read_text_lines(spark, sf01).collect())
    assert got == want


def test_word_count(spark, sf01, landed):
    want = Counter(tok for _, c, _ in landed for line in _lines(c) for tok in _java_split(line))
    got = {r.word: r["count"] for r in files.word_count(spark, sf01).collect()}
    assert got == dict(want)


def test_token_total(spark, sf01, landed):
    want = sum(len(_java_split(c)) for _, c, _ in landed)
    assert files.token_total(spark, sf01).collect()[0].tokens == want


def test_whole_files_and_archive_round_trip(spark, sf01, landed):
    want = sorted((p, c) for p, c, _ in landed)
    assert sorted((r.path, r.content) for r in files.whole_file_rows(spark, sf01).collect()) == want
    assert sorted((r.file_name, r.content) for r in files.pack_small_files(spark, sf01).collect()) == want


def test_combined_lines(spark, sf01, landed):
    got = files.combined_lines(spark, sf01, "/landing/app_logs/", "/landing/notes/").collect()
    want = Counter()
    for p, c, _ in landed:
        src = "a" if p.startswith("/landing/app_logs/") else "b" if p.startswith("/landing/notes/") else None
        if src:
            for i, line in enumerate(_lines(c)):
                want[(src, p, i + 1, line)] += 1
    assert Counter(tuple(r) for r in got) == want


def test_sorted_word_file(spark, sf01, landed):
    counts = Counter(tok for _, c, _ in landed for line in _lines(c) for tok in _java_split(line))
    ordered = sorted(counts, key=lambda w: w.encode("utf-8"))
    want = [(i + 1, f"{w}\t{counts[w]}") for i, w in enumerate(ordered)]
    got = sorted(tuple(r) for r in files.sorted_word_file(spark, sf01).collect())
    assert got == want


def test_word_count_job_refuses_existing_output(spark, sf01, tmp_path):
    out = str(tmp_path / "out")
    f = spark.read.parquet(os.path.join(sf01, "small_files.parquet"))
    files.word_count_to_file(f, out)
    with pytest.raises(Exception):
        files.word_count_to_file(f, out)


def test_approx_words(spark, sf01, landed):
    counts = Counter(tok for _, c, _ in landed for line in _lines(c) for tok in _java_split(line))
    distinct = len(counts)
    est = files.approx_distinct_words(spark, sf01).collect()[0].distinct_words
    assert abs(est - distinct) <= 0.05 * distinct
    del counts[""]
    n = sum(counts.values())
    top = {r.word: r["count"] for r in files.approx_top_words(spark, sf01).collect()}
    assert len(top) <= 100
    c100 = sorted(counts.values(), reverse=True)[99]
    for w, c in top.items():
        assert abs(c - counts[w]) <= 0.01 * n
        assert counts[w] >= c100 - 0.01 * n
    for w, c in counts.items():
        if c > 0.02 * n:
            assert w in top


def test_inventory_and_table_scan(spark, sf01):
    assert assert_same(files.small_file_inventory(spark, sf01), sf01, files_sql.SMALL_FILE_INVENTORY_SQL) > 0
    assert assert_same(files.warehouse_table_scan(spark, sf01), sf01, files_sql.WAREHOUSE_TABLE_SCAN_SQL) > 0
