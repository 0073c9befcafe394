"""Posting-list search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pursefit.llm import vector_search
from pursefit.llm.vector_search import fit_index, nearest_vectors


def brute(ids, x, k):
    found = {}
    for i, q in zip(ids, x, strict=True):
        if i % 20 == 0:
            scores = x @ q
            order = sorted((-s, j) for s, j in zip(scores, ids, strict=True) if j != i)
            found[i] = order[:k]
    return found


@pytest.mark.parametrize(("kind", "list_rows"), [
    ("spread", 100), ("spread", 1500), ("clustered", 100), ("scaled", 100)])
def test_recall(spark, monkeypatch, kind, list_rows):
    monkeypatch.setattr(vector_search, "LIST_ROWS", list_rows)
    monkeypatch.setattr(vector_search, "CELL_VECTORS", 150)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 40)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 24))
    if kind == "clustered":
        x = x * 0.1 + rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if kind == "scaled":
        x *= rng.uniform(0.5, 2, (3000, 1))
    x = x.astype("f4").astype("f8")
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                               "vec_id long, embedding array<float>")
    want = brute(range(3000), x, 20)
    rows = nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()
    assert len(rows) == 20 * len(want)
    hits = sum(r["vec_id"] in {j for _, j in want[r["query_id"]]} for r in rows)
    assert hits / len(rows) >= 0.93
    for r in rows[:200]:
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]), abs=1e-12)


def test_copies_ties_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 0.0]) for i in range(100)]
    odd = [(200, None), (220, []), (240, [0.0, 0.0]), (260, [nan, 1.0]), (280, [inf, 0.0]),
           (300, [None, 1.0]), (320, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in [*same, (101, [2.0, 0.0]), *odd]],
                               "vec_id long, embedding array<float>, score int")
    rows = nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert {r["query_id"] for r in rows} == {0, 20, 40, 60, 80}
    first = [(r["rank"], r["vec_id"]) for r in rows if r["query_id"] == 0]
    assert first == [(1, 101), *((n + 1, n) for n in range(1, 20))]
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_lists_are_balanced_and_the_walk_finds_the_nearest_centres():
    x = np.random.default_rng(1).normal(size=(6400, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = fit_index(x, 1.0, 64_000, 10)
    assert len(index.centres) == 64
    points = index.lifted(x[:500])
    best, far = index.nearest(points, 8)
    true = np.linalg.norm(points[:, None] - index.centres[None], axis=2).argmin(axis=1)
    assert (best[:, 0] == true).mean() > 0.95 and (np.diff(far, axis=1) >= 0).all()
    assert all(len({*row}) == 8 for row in best)
