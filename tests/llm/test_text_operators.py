"""Each operator against a plain computation, on invented rows that include odd ones."""

import os
import random
from collections import Counter

import pytest
import tiktoken

from riverbed.llm import bpe, decontamination, near_duplicates, repeated_passages

SCHEMA = "doc_id long, text string, score double, token_ids string"  # the last two clash with new columns
WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "hy") for b in ("lan", "mer", "nis", "pot", "rus", "ték")]


def prose(seed, words=80):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1)
    edited = base.split()
    edited[40] = "other"
    passage = prose(2, 60)
    texts = [base, base, " ".join(edited), prose(3) + " " + passage + " " + prose(4), prose(5) + " " + passage,
             None, "", " \n\t ", "a", "be " * 300, "x" * 5000, prose(6, 8000), "tab\tand  two   spaces \n", "é" * 150 + "ñ", prose(6, 8000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 0.5, "old") for i, t in rows], SCHEMA)


def test_tokens_equal_the_reference_encoder_and_decode_back(docs, rows):
    vocabulary = bpe.Vocabulary.read()
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=dict(zip(vocabulary.tokens, vocabulary.ids)), special_tokens={})
    found = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i].token_ids == known.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
        assert found[i].score == 0.5


def test_perfect_hash_gives_each_key_a_slot():
    keys = [str(i).encode() for i in range(2000)]
    table = bpe.PerfectHash(keys)
    assert [table.candidate(k) for k in keys] == list(range(2000))


def expected_components(rows, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}
    for _ in sets:  # as often as the longest chain could need
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) * 100 >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    return {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 80).collect()}
    assert found == expected_components(rows, 80)


def test_near_duplicates_follow_chains(spark):
    words = prose(9, 100).split()
    rows = []
    for i in range(12):  # each text differs from the next one in one word, the ends in eleven
        words = [*words[:8 * i], f"new{i}", *words[8 * i + 1:]]
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: c for i, (_, c, _) in expected_components(rows, 80).items()}
    assert {r.component_id for r in found} == {0}


def test_a_large_crowd_of_near_copies_equals_all_pairs(spark, monkeypatch):
    """Copies of two texts with words replaced, so that similarities lie on both sides of the limit and no copy is like all others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    texts = []
    for k in range(240):
        words, edits = prose(40 + k % 2, 120).split(), random.Random(k)
        for _ in range(1 + k % 3):
            words[edits.randrange(120)] = f"edit{edits.randrange(30)}"
        texts.append(" ".join(words))
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    component, linked = list(range(len(sets))), [[b for b in range(len(sets)) if 100 * len(s & sets[b]) >= 85 * len(s | sets[b])] for s in sets]
    while (lower := [min(component[b] for b in near) for near in linked]) != component:
        component = lower
    assert 10 < len(set(component)) < 200
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df, 85).collect()}
    assert [found[i] for i in range(len(texts))] == component


@pytest.mark.parametrize("index_pieces", [repeated_passages.INDEX_PIECES, 1])  # with 1, every key counts as a very common one
def test_repeats_equal_a_count_of_all_windows(docs, rows, monkeypatch, index_pieces):
    monkeypatch.setattr(repeated_passages, "INDEX_PIECES", index_pieces)
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    for i, body in data.items():
        gone = {k for at in range(len(body) - 199) if seen[body[at:at + 200]] > 1 for k in range(at, at + 200)}
        assert bytes(found[i].kept_bytes) == bytes(b for k, b in enumerate(body) if k not in gone), i
        assert sum(s["last"] - s["first"] for s in found[i].removed) == len(gone)


def test_items_are_found_whole_and_edited(spark):
    item, short = prose(20, 30), "only three words"
    edited = item.split()
    edited[-1] = "changed"
    half = " ".join(item.split()[:15])
    docs = spark.createDataFrame([(1, prose(21) + " " + item.upper() + ". " + prose(22)), (2, " ".join(edited)), (3, half),
                                  (4, None), (5, ""), (6, short)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, short), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert (found[1, 7].first_word, found[1, 7].n_words, found[1, 7].similarity) == (80, 30, 1.0)
    assert found[2, 7].similarity == pytest.approx(25 / 27)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert bpe.encode_texts(none, bpe.Vocabulary.read()).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert decontamination.find_items(none, items).count() == 0
    assert os.environ["TOKENIZER_DIR"]
