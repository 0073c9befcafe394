"""The discriminant against its formula, and its accuracy on labels it never saw."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from pursefit.llm.quality_model import (
    LEAST_SHRINKAGE, PRIOR_DOCUMENTS, fit_classes, quality_scores, score, scored_documents,
)


def test_equal_to_the_densities_of_two_normal_distributions(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)), rng.normal(2, 1, (40, 3))])
    good = np.repeat([1, 0], [300, 40])
    rows = spark.createDataFrame([(*map(float, v), int(g)) for v, g in zip(x, good)],
                                 "a double, b double, c double, good int")
    found = np.array([r[0] for r in rows.select(
        score(fit_classes(rows, ["a", "b", "c"]), [rows.a, rows.b, rows.c])).collect()])

    def log_density(own):
        n = len(own)
        share = max(LEAST_SHRINKAGE, PRIOR_DOCUMENTS / (PRIOR_DOCUMENTS + n))
        cov = (1 - share) * np.cov(own.T, ddof=0) + share * np.diag(x.var(axis=0))
        away = x - own.mean(axis=0)
        return (np.log(n) - np.linalg.slogdet(cov)[1] / 2
                - np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away) / 2)

    apart = log_density(x[good == 1]) - log_density(x[good == 0])
    assert found == pytest.approx((1 + apart / (1 + abs(apart))) / 2, abs=1e-9)


def test_held_out_accuracy(spark, sf001):
    rows = {r["doc_id"]: r for r in quality_scores(spark, sf001).collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r["held_out"] == (crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1
               and r["predicted"] == (r["score"] >= 0.3) for i, r in rows.items())
    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    judged = [(r["quality"], rows[r["doc_id"]]["predicted"]) for r in labels
              if rows[r["doc_id"]]["held_out"]]
    assert len(judged) > 50
    assert np.mean([a == b for a, b in judged]) >= 0.95
    assert np.mean([b == 0 for a, b in judged if a == 0]) >= 0.9


def test_held_out_labels_are_not_learned_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(600)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    turned = labels.selectExpr(
        "doc_id", "if(crc32(cast(string(doc_id) as binary)) % 5 = 0, 1 - quality, quality) as quality")
    one, two = (sorted((r["doc_id"], round(r["score"], 9)) for r in scored_documents(docs, x).collect())
                for x in (labels, turned))
    assert one == two


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, "", 1), (2, "w " * 90_000, 1)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, quality int")
    found = scored_documents(docs, labels).collect()
    assert [r["score"] for r in found] == [0.5] * 4 and len({r["held_out"] for r in found}) <= 2
    assert scored_documents(docs.limit(0), labels.limit(0)).count() == 0
