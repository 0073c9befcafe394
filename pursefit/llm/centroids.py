"""Clustering of vectors around centroids, exact and the same on any cluster.

Components are turned into whole numbers, so sums do not depend on the order
in which tasks add them.  A vector's nearest centroid is found by a threshold
search: for each dimension the centroids are sorted by their value there, and
the search walks outward from the vector's own value in all dimensions at
once.  Whatever has not been met yet is at least as far away as the points
reached, so the search stops when that distance exceeds the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, settled

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
# Distances between vectors within these bounds fit a 64-bit number.
LARGEST = 1 << 26
VECTORS_AT_ONCE = 1024


class ThresholdSearch:
    """The nearest of some centroids (rows of whole numbers) to any vector."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.sorted = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and squared distance; ties go to the smaller number."""
        found = [self._nearest(vectors[i:i + VECTORS_AT_ONCE])
                 for i in range(0, len(vectors), VECTORS_AT_ONCE)]
        return tuple(np.concatenate([np.empty(0, np.int64), *part])
                     for part in (zip(*found) if found else ([], [])))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, dimensions = self.centroids.shape
        every = np.arange(dimensions)
        # The next centroid to meet below and above the vector's value, in each dimension.
        above = np.stack([np.searchsorted(self.sorted[:, d], vectors[:, d]) for d in every], axis=1)
        below = above - 1
        far = np.full((len(vectors), count), np.iinfo(np.int64).max)
        met = np.zeros(far.shape, bool)
        walking = np.arange(len(vectors))
        for _ in range(count):
            here = vectors[walking]
            gaps = [np.where(ok, np.abs(self.sorted[np.clip(at, 0, count - 1), every] - here), LARGEST * 4)
                    for at, ok in ((below, below >= 0), (above, above < count))]
            down = gaps[0] <= gaps[1]
            step = np.where(down, below, above)
            new = np.zeros((len(walking), count), bool)
            new[np.arange(len(walking))[:, None], self.order[step, every]] = True
            rows, which = np.nonzero(new & ~met[walking])
            far[walking[rows], which] = ((here[rows] - self.centroids[which]) ** 2).sum(axis=1)
            met[walking] |= new
            frontier = (np.where(down, *gaps) ** 2).sum(axis=1)
            # On a tie an unmet centroid could have the smaller number, so the walk goes on.
            on = frontier <= far[walking].min(axis=1)
            below, above = (below - down)[on], (above + ~down)[on]
            walking = walking[on]
            if not len(walking):
                break
        return far.argmin(axis=1), far.min(axis=1)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, the components as whole numbers, of all rows that have them.

    Vectors of another length, and those with a component that is null, not
    finite or beyond a quarter of a million, take no part.
    """
    parts = F.col("embedding")
    scaled = F.transform(parts, lambda v: F.floor(v.cast("double") * SCALE))
    usable = F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v.cast("double")) * SCALE < LARGEST))
    return (vectors.select("vec_id", "embedding").where((F.size(parts) == dimensions) & usable)
            .select("vec_id", scaled.alias("vector")))


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The ``count`` vectors whose ids have the least digests, null ids last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _as_matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean, rounded down, of the vectors nearest to it."""
    search = ThresholdSearch(centroids)
    width = centroids.shape[1] + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(centroids), width), np.int64)
        for batch in batches:
            if len(batch):
                x = _as_matrix(batch["vector"])
                np.add.at(sums, search.nearest(x)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
        cluster, place = np.nonzero(sums)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    # One number for each component of each centroid reaches the driver.
    totals = (vectors.select("vector").mapInPandas(add_up, "cluster int, place int, total long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros((len(centroids), width), np.int64)
    for r in totals:
        sums[r["cluster"], r["place"]] = r["total"]
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def clustered(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Each vector's cluster, squared distance and the sums of those, and its centroid's digest.

    Takes the result of :func:`whole_vectors`.  Rows that repeat an id or a
    vector each count; no row gives no row.
    """
    vectors = settled(vectors)
    centroids = first_centroids(vectors, count)
    result = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result)
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    search = ThresholdSearch(centroids)

    @F.pandas_udf("cluster int, distance long")
    def assign(column: pd.Series) -> pd.DataFrame:
        cluster, distance = search.nearest(_as_matrix(column))
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    assigned = settled(vectors.select("vec_id", assign("vector").alias("a")).select("vec_id", "a.*"))
    sums = {r["cluster"]: r["total"] for r in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = vectors.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()),
          hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every vector of the table."""
    return clustered(whole_vectors(corpus_table(spark, base, "embeddings", "vec_id", "embedding")))
