"""Stages of the corpus pipeline in a row, on invented documents."""

import corpus_pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def test_one_of_repeated_rows_stays_whole(spark):
    again, edited = prose(30), prose(31)
    texts = [(1, again), (1, again), (2, "short text"), (2, "short text"), (3, edited), (3, edited + " more"),
             (4, prose(32)), (4, prose(33)), (None, prose(34)), (None, prose(34)), (5, prose(35))]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in texts], SCHEMA)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    left = corpus_pipeline.cut_repeated_passages(spark, left, "").collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" more")) for r in left) == sorted({(i or 0, t.removesuffix(" more")) for i, t in texts})


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, prose(36), None, 1), (2, "12 34", None, 5), (3, None, None, None)], SCHEMA)
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()] == [(1, None)]


def write_tables(spark, folder, docs, items=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_leaking_rows_go_and_rows_with_their_id_stay(spark, tmp_path):
    item = prose(50, 12)
    texts = [(1, prose(51)), (1, prose(52) + " " + item), (None, item), (None, prose(53)), (2, None), (3, item + " " + prose(54))]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in texts], SCHEMA)
    write_tables(spark, str(tmp_path), docs, [item])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, prose(51)), (None, prose(53)), (2, None)}


def test_all_stages_in_a_row(spark, tmp_path):
    item, passage, copied = prose(60, 12), prose(61, 60), prose(62)
    texts = [copied, copied, copied + " end", prose(63) + " " + passage, prose(64) + " " + passage, prose(65) + " " + item, prose(66), "12 34", None, ""]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    write_tables(spark, str(tmp_path), docs, [item])
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(left) == [0, 3, 4, 6]
    assert left[0].text == copied and left[6].text == prose(66)
    assert left[3].text.strip() == prose(63) and left[4].text.strip() == prose(64)
    assert all(r.lang == "en" and r.token_ids for r in left.values())


def test_no_documents_at_all(spark, tmp_path):
    write_tables(spark, str(tmp_path), spark.createDataFrame([], SCHEMA))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
