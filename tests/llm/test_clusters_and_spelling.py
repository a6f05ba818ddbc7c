"""Near copies of vectors, centroid clusters and spelling variants against plain loops.  All rows are invented."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from riverbed.llm import centroids, close_vectors, spelling

ODD_VECTORS = [None, [], [0.0] * 6, [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0]]


def copies_of(base: np.ndarray, count: int, noise: float, seed: int) -> np.ndarray:
    return base + noise * np.random.default_rng(seed).normal(size=(count, len(base)))


def links_and_components(vectors: dict, similarity: float):
    """Both by comparing all pairs of {id: (label, vector)}."""
    linked = {i: set() for i in vectors}
    for i, (label, v) in vectors.items():
        for j, (other, w) in vectors.items():
            if i != j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= similarity:
                linked[i].add(j)
    component = {i: i for i in vectors}
    while (lower := {i: min([component[i], *[component[j] for j in linked[i]]]) for i in vectors}) != component:
        component = lower
    return {i: len(s) for i, s in linked.items()}, component


@pytest.mark.parametrize("block_rows", [512, 7])
def test_close_vectors_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(close_vectors, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(2)
    one, two = random.normal(size=(2, 32))
    # A crowd around one vector whose pairs lie on both sides of the limit, a chain, exact copies and strangers.
    chain = [np.cos(a) * one / np.linalg.norm(one) + np.sin(a) * two / np.linalg.norm(two) for a in np.arange(0, 1.2, 0.15)]
    rows = [*copies_of(one, 60, 0.1, 3), *copies_of(two, 40, 0.14, 4), *chain, two, two, 5 * two, *random.normal(size=(60, 32))]
    labels = [i % 2 for i in range(100)] + [2] * (len(rows) - 100)
    vectors = {i + 10: (label, v) for i, (label, v) in enumerate(zip(labels, rows))}
    table = [(i, v.tolist(), label, "x") for i, (label, v) in vectors.items()]
    table += [(1000 + i, v, 2, "x") for i, v in enumerate(ODD_VECTORS)] + [(2000, two.tolist(), None, "x"), (None, two.tolist(), 2, "x"), (2001, two[:5].tolist(), 2, "x")]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, component_id string")
    found = {r.vec_id: r for r in close_vectors.close_vectors(df).collect()}
    assert len(found) == len(table)
    links, component = links_and_components(vectors, 0.98)
    assert max(links.values()) > 10 and {i: found[i].n_links for i in vectors} == links
    assert {i: found[i].component_id for i in vectors} == component
    for i in set(found) - set(vectors):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_a_crowd_of_equal_vectors_and_an_empty_table(spark):
    schema = "vec_id long, embedding array<float>, label int"
    df = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3000)], schema)
    assert {(r.n_links, r.component_id) for r in close_vectors.close_vectors(df).collect()} == {(2999, 0)}
    assert close_vectors.close_vectors(spark.createDataFrame([], schema)).collect() == []


def test_clusters_equal_a_plain_loop(spark):
    random = np.random.default_rng(5)
    vectors = {i: np.round(v, 2) for i, v in enumerate(random.normal(size=(300, 6)))}
    vectors |= {400 + i: vectors[0] for i in range(9)}  # copies, and so ties between centroids
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()] + [(1000 + i, v, 1) for i, v in enumerate(ODD_VECTORS)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    found = {r.vec_id: r for r in centroids.cluster(df, clusters=12, rounds=3, size=6, scale=10, seed=7).collect()}

    vectors[1002] = np.zeros(6)  # of the odd ones, only this has a place
    whole = {i: np.floor(10 * v).astype(int) for i, v in vectors.items()}
    places = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"7:{i}".encode()).hexdigest())[:12]]

    def nearest():
        return {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(places)) for i, v in whole.items()}

    for _ in range(3):
        own = nearest()
        groups = [[whole[i] for i in whole if own[i][1] == k] for k in range(12)]
        places = [np.array([sum(map(int, column)) // len(g) for column in zip(*g)]) if g else c for g, c in zip(groups, places)]
    own = nearest()
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == own
    assert {r.inertia for r in found.values()} == {sum(d for d, _ in own.values())}
    for i, r in found.items():
        assert r.cluster_inertia == sum(d for d, k in own.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [0.5]), (2, [0.5]), (3, [-9.0])], schema)
    assert sorted((r.vec_id, r.distance) for r in centroids.cluster(few, 40, 2, 1).collect()) == [(1, 0), (2, 0), (3, 0)]
    assert centroids.cluster(spark.createDataFrame([], schema), 40, 2, 1).collect() == []


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("index_words", [4096, 5])
def test_spelling_variants_equal_all_pairs(spark, index_words):
    random = np.random.default_rng(6)
    counts = Counter({"".join(random.choice(list("abé"), random.integers(5, 9))): int(random.choice([1, 2, 3, 25, 400])) for _ in range(250)})
    runs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), (None,)], "word string")
    found = {r.word: r for r in spelling.spelling_variants(runs, least_letters=5, index_words=index_words).collect()}
    counts = {w: n for w, n in counts.items() if n > 1}
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    assert any(forms[w] in forms for w in forms)
    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in found.items()} == {
        w: (n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root(w)) for w, n in counts.items()}


def test_runs_of_letters_in_odd_texts(spark):
    long = "Ab" * 400_000
    texts = ["Élan-VITAL straße_ÉCLAIRS x", None, "", "1234567 abc", long, "naïveté\ncafé"]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    found = [(r.doc_id, r.word) for r in spelling.letter_runs(df).collect()]
    assert found == [(0, "Éclairs"), (4, long.lower()), (5, "naïveté")]
    repeated = spelling.letter_runs(df.union(df))
    assert {(r.word[:5], r.n) for r in spelling.spelling_variants(repeated).collect()} == {("Éclai", 2), ("ababa", 2), ("naïve", 2)}
    assert spelling.spelling_variants(spelling.letter_runs(df.limit(0))).collect() == []
