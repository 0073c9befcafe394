"""Clusters against a plain comparison of every vector with every centroid."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from pursefit.llm.centroids import LARGEST, ThresholdSearch, embedding_clusters

FIELDS = "vec_id long, embedding array<float>, cluster string"


def brute(rows):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (r[0] is None, sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:40]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n)
                   for n, c in enumerate(centroids))

    for _ in range(5):
        own = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, own, strict=True) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted((-1 if i is None else i, c, d, sum(e for _, e, f in found if f == c),
                   sum(e for _, e, _ in found),
                   sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for i, d, c in found)


def clusters(spark, folder, rows):
    spark.createDataFrame([(*r, "x") for r in rows], FIELDS).repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")
    return sorted((-1 if r[0] is None else r[0], *r[1:])
                  for r in embedding_clusters(spark, str(folder)).collect())


def test_equal_to_comparing_with_every_centroid(spark, tmp_path):
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(9, 64))
    rows = [(i, (middle[i % 9] + rng.normal(size=64) / 3).tolist()) for i in range(500)]
    rows += [(i, [float(i % 3)] * 64) for i in range(600, 660)] + [rows[5], rows[5], (None, rows[6][1])]
    rows += [(700, None), (701, []), (702, [1.0] * 63), (703, [None] + [1.0] * 63),
             (704, [math.nan] * 64), (705, [math.inf] + [0.0] * 63), (706, [0.0] * 64)]
    assert clusters(spark, tmp_path, rows) == brute(rows)


def test_few_vectors_and_none(spark, tmp_path):
    rows = [(i, [i / 7] * 64) for i in range(5)]
    assert clusters(spark, tmp_path / "few", rows) == brute(rows)
    assert clusters(spark, tmp_path / "none", [(1, [1.0])]) == []


@pytest.mark.parametrize(("count", "dimensions", "width"), [
    (40, 64, 9), (40, 2, 4), (7, 3, LARGEST), (1, 5, 100), (300, 1, 500)])
def test_threshold_search(count, dimensions, width):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-width, width, (count, dimensions))
    vectors = rng.integers(-width, width, (700, dimensions))
    far = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = ThresholdSearch(centroids).nearest(vectors)
    assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
