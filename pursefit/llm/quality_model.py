"""A quality score from the shape of a text: regularised quadratic discriminant.

Good and bad documents are each described by a normal distribution over a few
transformed statistics of the whole text.  A document's score compares how
dense the two are where it lies.  The distributions are fitted on the sums of
all labelled documents, which Spark adds up; no sample leaves the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.quality import counted
from pursefit.llm.tables import corpus_table, settled

HELD_OUT_EVERY = 5
GOOD_FROM = 0.3

# A class's covariances are mixed with the variances of all documents, as if so many
# documents had been added, and at least in this share.  That keeps them invertible where
# all documents of a class agree in a statistic.
PRIOR_DOCUMENTS = 20
LEAST_SHRINKAGE = 0.02

# (count, what it is a share of, factor): log(1 + factor * share) spreads small shares out.
SHARES = [("n_symbols", "n_words", 50), ("n_echoes", "n_words", 50),
          ("n_repeat_words", "n_words", 10), ("n_dup_lines", "n_lines", 10),
          ("n_capitals", "word_chars", 50), ("word_chars", "n_words", 1), ("n_words", "n_lines", 1)]


def statistics(counts: str) -> list[Column]:
    """The transformed statistics of a text, from the struct ``counts`` of its counts."""
    return [F.log1p(F.col(f"{counts}.{n}") * by / F.greatest(F.col(f"{counts}.{of}"), F.lit(1)))
            for n, of, by in SHARES] + [F.log1p(f"{counts}.n_words")]


@dataclass
class NormalClass:
    """A class's mean, the inverse Cholesky factor of its covariances, and its log weight."""

    mean: np.ndarray
    whiten: np.ndarray
    weight: float

    @classmethod
    def fit(cls, n: int, mean: np.ndarray, covariance: np.ndarray, common: np.ndarray) -> NormalClass:
        share = max(LEAST_SHRINKAGE, PRIOR_DOCUMENTS / (PRIOR_DOCUMENTS + n))
        factor = np.linalg.cholesky((1 - share) * covariance + share * np.diag(common))
        return cls(mean, np.linalg.inv(factor), float(np.log(n) - np.log(np.diag(factor)).sum()))

    def log_density(self, x: list[Column]) -> Column:
        """The log density at ``x``, times the class's share, but for a constant."""
        centred = [v - float(m) for v, m in zip(x, self.mean, strict=True)]
        axes = [reduce(add, [c * float(w) for c, w in zip(centred, row[:i + 1])])
                for i, row in enumerate(self.whiten)]
        return self.weight - reduce(add, [a * a for a in axes]) / 2


def fit_classes(described: DataFrame, names: list[str]) -> dict[int, NormalClass]:
    """Fit good (1) and bad (0) on all rows of ``described``; empty if a class has under 2 rows."""
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = {r["good"]: r for r in described.groupBy("good").agg(
        F.count("*").alias("n"), *[F.sum(n).alias(f"sum_{n}") for n in names],
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"sum_{i}_{j}") for i, j in pairs]).collect()}
    if any(c not in sums or sums[c]["n"] < 2 for c in (0, 1)):
        return {}

    def moments(rows) -> tuple[int, np.ndarray, np.ndarray]:
        n = sum(r["n"] for r in rows)
        mean = np.array([sum(r[f"sum_{name}"] for r in rows) for name in names]) / n
        square = np.zeros((len(names), len(names)))
        for i, j in pairs:
            square[i, j] = square[j, i] = sum(r[f"sum_{i}_{j}"] for r in rows) / n
        return n, mean, square - np.outer(mean, mean)

    common = np.maximum(np.diag(moments([sums[0], sums[1]])[2]), 1e-6)
    return {c: NormalClass.fit(*moments([sums[c]]), common) for c in (0, 1)}


def score(classes: dict[int, NormalClass], x: list[Column]) -> Column:
    """From 0 to 1, higher where good documents are denser; 0.5 where both are alike.

    Unlike a logistic curve this one keeps telling documents apart far from
    the middle.
    """
    if not classes:
        return F.lit(0.5)
    apart = classes[1].log_density(x) - classes[0].log_density(x)
    return (1 + apart / (1 + F.abs(apart))) / 2


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every row of ``docs``.

    Labels of held-out documents (a fifth, picked by id) are never learned
    from.  A document labelled both ways counts as good; null labels are
    passed over.  Null texts are empty ones, which are scored like any other.
    Without labels of both kinds every score is 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary"))
                          % HELD_OUT_EVERY == 0, F.lit(False))
    counts = docs.select("doc_id", held_out.alias("held_out"), counted(F.col("text")).alias("counts"))
    names = [f"x{i}" for i in range(len(SHARES) + 1)]
    described = settled(counts.select("doc_id", "held_out", *[
        x.alias(n) for x, n in zip(statistics("counts"), names, strict=True)]))
    judged = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("good")))
    classes = fit_classes(described.where(~F.col("held_out")).join(judged, "doc_id"), names)
    return described.select("doc_id", "held_out", score(classes, [F.col(n) for n in names]).alias("score"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score and whether it counts as good."""
    scored = scored_documents(corpus_table(spark, base, "documents", "doc_id", "text"),
                              corpus_table(spark, base, "labels", "doc_id", "quality"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
