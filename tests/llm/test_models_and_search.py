"""Models by their accuracy on unseen rows, searches against brute force.  All rows are invented."""

import numpy as np
import pytest

from riverbed.llm import language, nearest_vectors, quality, token_counts, toxicity, url_rules
from riverbed.llm.common import sample_by_label
from tests.helpers import assert_same
from tests.llm.test_text_operators import prose


def test_language_network_tells_languages_apart(spark):
    english = [" ".join(np.random.default_rng(i).choice(["the", "house", "with", "and", "there"], 40)) for i in range(60)]
    german = [" ".join(np.random.default_rng(i).choice(["das", "für", "und", "nicht", "schön"], 40)) for i in range(60)]
    windows, names = language.training_windows(english[:40] + german[:40], ["en"] * 40 + ["de"] * 40)
    model = language.train(windows, names, steps=60)
    rows = [(i, t, "x") for i, t in enumerate(english[40:] + german[40:] + [None, "", "12 34"])]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()
    assert [r.lang_pred for r in found] == ["en"] * 20 + ["de"] * 20 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)


def test_toxic_words_and_their_offsets(spark):
    rows = [(i, prose(i, 30) + (" you zorgblat fool " if i % 3 == 0 else " ") + prose(i + 500, 30), int(i % 3 == 0)) for i in range(120)]
    model = toxicity.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = [(1, "baban zorgblat, " + prose(900)), (2, prose(901)), (3, None), (4, "")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found[1].score >= 0.5 > max(found[2].score, found[3].score, found[4].score)
    assert any(s.start <= 6 and s.end >= 15 for s in found[1].toxic_spans)


def test_rare_toxic_documents_are_learnt_from(spark):
    rows = [(i, prose(i, 30) + (" you zorgblat fool " if i % 100 == 0 else " ") + prose(i + 5000, 30), int(i % 100 == 0)) for i in range(2000)]
    model = toxicity.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), rows=200)
    tests = spark.createDataFrame([(1, "baban zorgblat, " + prose(9000)), (2, prose(9001))], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(tests, model).collect()}
    assert found[1] >= 0.5 > found[2]


@pytest.mark.parametrize("toxic", [1, 3, 5, 8])
def test_a_few_toxic_documents_are_enough(spark, toxic):
    rows = [(i, prose(i, 30) + (" you zorgblat fool " if i < toxic else " ") + prose(i + 5000, 30), int(i < toxic)) for i in range(1500)]
    model = toxicity.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = spark.createDataFrame([(1, "baban zorgblat, " + prose(9000)), (2, prose(9001))], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(tests, model).collect()}
    assert found[1] >= 0.5 > found[2]


def test_rare_languages_are_learnt(spark):
    rows = [(i, prose(i, 30), f"rare{i}" if i < 3 else "common") for i in range(2000)]
    model = language.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=40)
    assert model.languages == ["common", "rare0", "rare1", "rare2"]


def test_sample_keeps_to_its_bound_and_takes_rare_labels_whole(spark):
    df = spark.range(20_000).selectExpr("id", "CASE WHEN id < 50 THEN 'a' WHEN id < 5000 THEN 'b' ELSE 'c' END AS label")
    found = dict(sample_by_label(df, "id", "label", 1000).groupBy("label").count().collect())
    assert found["a"] == 50 and found["b"] > 250 and 850 < sum(found.values()) < 1150
    assert sample_by_label(df, "id", "label", 20_000).count() == 20_000


def test_marginals_equal_all_paths():
    model = toxicity.ToxicityModel(step=np.array([[0.3, -1.0], [-0.5, 0.8]]))
    odds, first = np.array([0.5, 3.0, 0.2, 2.0]), np.array([True, False, False, True])
    total, toxic = 0.0, np.zeros(3)
    for path in np.ndindex(2, 2, 2):
        weight = np.prod([o ** s for o, s in zip(odds, path)]) * np.exp(sum(model.step[a, b] for a, b in zip(path, path[1:])))
        total, toxic = total + weight, toxic + weight * np.array(path)
    assert model.marginals(odds, first) == pytest.approx([*(toxic / total), 2 / 3])


def test_quality_ranks_prose_above_repeated_words(spark):
    rows = [(i, prose(i, 60) if i % 2 else "spam " * 60, i % 2) for i in range(60)]
    model = quality.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    tests = [(1, prose(700, 60)), (2, "other " * 50), (3, None), (4, "")]
    found = {r.doc_id: r.score for r in quality.score_quality(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found[1] >= quality.THRESHOLD_SCORE > found[2]
    assert all(0 <= s <= 1 for s in found.values())


def test_quality_is_fitted_on_all_pairs_of_all_rows(spark):
    random = np.random.default_rng(3)
    figures, good, weights = random.normal(size=(40, 4)), np.arange(40) % 3 > 0, random.normal(size=4)
    loss, slope = quality.pair_loss(np.ones(40), figures, good, weights, 0.0)
    pairs = np.array([a - b for a in figures[good] for b in figures[~good]])
    assert loss == pytest.approx(np.log1p(np.exp(-pairs @ weights)).mean())
    assert slope == pytest.approx((-pairs / (1 + np.exp(pairs @ weights))[:, None]).mean(0))
    rows = [([float(i % 7 == 0)] + [float(i % 5)] * 11, int(i % 7 > 0)) for i in range(700)]
    model = quality.fit(spark.createDataFrame(rows, "features array<double>, quality int"))
    scores = model.score(np.array([r[0] for r in rows]))
    assert ((scores >= quality.THRESHOLD_SCORE) == [r[1] == 1 for r in rows]).all()


def test_value_at_a_place_equals_sorting(spark):
    values = [*np.random.default_rng(4).normal(size=300).tolist(), *[0.25] * 50, 1e9, -1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.value_at(df, "v", k) for k in (0, 190, 351)] == [sorted(values)[k] for k in (0, 190, 351)]


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    vectors = np.random.default_rng(1).normal(size=(80, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90 + k, vectors[3].tolist()) for k in range(9)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8)]
    rows = [(-1, [1.0, 2.0]), *rows]  # a truncated vector comes first
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(df, df.where("vec_id % 3 = 0")).collect()
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if 0 <= i < 200}
    for query in (i for i in usable if i % 3 == 0):
        best = sorted((-round(float(usable[query] @ v), 9), i) for i, v in usable.items() if i != query)[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for _, i in best]


def test_url_rules_equal_plain_sql(spark, sf01):
    assert_same(url_rules.page_verdicts(spark, sf01), sf01, url_rules.PAGE_VERDICTS_SQL)


def test_odd_urls(spark):
    urls = ["http://Sub.Example.NET/en/x", "http://example.net", "http://net/", "no scheme", None, "", "http://anet/en/", "x://a.net?/en/"]
    df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    found = {r.id: (r.rule, r.verdict) for r in url_rules.apply_rules(df, rules).collect()}
    assert found == {0: ("example.net/en/", "allow"), 2: ("net/", "block"), **{i: (None, "allow") for i in (1, 3, 4, 5, 6, 7)}}


def test_documents_that_cross_blocks_are_stitched(spark, tmp_path):
    files = {"a.bin": [5, 5, 9, 9, 5, 5, 5, 5, 5, 5, 5, 9, 5], "b.bin": [9], "c.bin": [], "d.bin": [5, 9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = sorted((r.path.rpartition("/")[2], r.document, r.first_token, r.n_tokens)
                   for r in token_counts.count_tokens(spark, str(tmp_path), 9, block_bytes=6).collect())
    assert found == [("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 7), ("a.bin", 3, 12, 1), ("b.bin", 0, 0, 0), ("d.bin", 0, 0, 1)]


def test_nearest_vectors_when_trees_and_leaves_are_split(spark, monkeypatch):
    """Trees with many leaves find nearly all neighbours, and splitting the leaves into blocks changes nothing."""
    random = np.random.default_rng(12)
    vectors = random.normal(size=(60, 16))[random.integers(0, 60, 6000)] + random.normal(size=(6000, 16)) * 0.4
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 50 = 0")
    whole = {tuple(r)[:3] for r in nearest_vectors.nearest(df, queries, leaves=60).collect()}
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 7)
    assert {tuple(r)[:3] for r in nearest_vectors.nearest(df, queries, leaves=60).collect()} == whole
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::50] @ unit.T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -2
    want = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(whole) == 600
    assert len({(q, i) for q, _, i in whole} & want) >= 0.9 * len(want)


def test_nearest_vectors_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(df, df).collect() == []
