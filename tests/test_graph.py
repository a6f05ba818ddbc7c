"""Stationary rank against a dense linear solve."""

import numpy as np
import pytest

from riverbed.operators.graph import pagerank


def _dense_rank(rows, damping=0.85):
    names = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in rows:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))))


def _graph(nodes, links):
    rng = np.random.default_rng(7)
    rows = [(f"p{a}", f"p{b}", int(w)) for a, b, w in
            zip(rng.integers(0, nodes, links), rng.integers(0, nodes, links), rng.integers(1, 4, links))]
    # A repeated edge, a self-loop and a node with no outgoing link.
    return rows + [("p1", "p2", 5), ("p3", "p3", 2), ("p4", "sink", 1)]


@pytest.mark.parametrize("nodes,links,damping", [(9, 30, 0.85), (3000, 9000, 0.5)])
def test_rank_matches_dense_solve(spark, nodes, links, damping):
    rows = _graph(nodes, links)
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    got = dict(pagerank(edges, damping=damping).collect())
    want = _dense_rank(rows, damping)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-12


def test_rank_that_does_not_converge_is_an_error(spark):
    edges = spark.createDataFrame(_graph(9, 30), "src string, dst string, weight long")
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank(edges, max_rounds=2, rounds_per_checkpoint=2)


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src string, dst string, weight long")
    assert pagerank(edges).count() == 0
