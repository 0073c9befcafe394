"""Nearest neighbours by inner product over balanced posting lists.

A bounded sample of vectors is halved again and again at the median, which
gives lists of equal size.  Every vector goes to its nearest list and, near a
border, to a few more.  A query finds its nearest list centres by walking a
graph of centres held in memory, keeps those within a distance ratio of the
nearest, and scores every vector of the lists kept in double precision.

How wide a border is and how large the ratio are chosen together on sampled
queries, so that the fewest vectors are scored for the recall wanted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, settled

NEIGHBOURS = 20
QUERY_EVERY = 20

# The index is fitted on this many vectors at most, and every vector is indexed.
SAMPLE_ROWS = 20_000
LIST_ROWS = 1000
MAX_LISTS = 1024
GRAPH_LINKS = 16
MAX_COPIES = 3
# A vector also goes to lists at most so many times as far as its nearest.
BORDER_RATIOS = (1.001, 1.01, 1.1)
# The lists searched hold this share of the true neighbours of sampled queries.
SAMPLE_QUERIES = 300
SAMPLE_RECALL = 0.94
# A list is scored in cells of at most so many vectors by so many queries.
CELL_VECTORS = 20_000
CELL_QUERIES = 2000


def halved(x: np.ndarray, lists: int) -> np.ndarray:
    """The centres of ``lists`` (a power of two) equally full cells of ``x``."""
    if lists == 1:
        return x.mean(axis=0, keepdims=True)
    first = x[np.argmax(((x - x.mean(axis=0)) ** 2).sum(axis=1))]
    ends = first, x[np.argmax(((x - first) ** 2).sum(axis=1))]
    for _ in range(4):
        side = x @ (ends[1] - ends[0])
        upper = side > np.median(side)
        if not upper.any():
            break
        ends = x[~upper].mean(axis=0), x[upper].mean(axis=0)
    order = np.argsort(x @ (ends[1] - ends[0]), kind="stable")
    half = len(x) // 2
    return np.vstack([halved(x[order[:half]], lists // 2), halved(x[order[half:]], lists // 2)])


@dataclass
class ListIndex:
    """List centres, the graph that links them, and the ratio that prunes lists."""

    centres: np.ndarray
    links: np.ndarray
    norm: float
    ratio: float = np.inf
    border: float = BORDER_RATIOS[0]
    # The vectors scored for a query, as a share of all, on sampled queries.
    scored: float = 1.0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all of them the greatest norm.

        Among such vectors the nearest has the largest inner product.
        """
        vectors = vectors / self.norm
        rest = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def directed(self, queries: np.ndarray) -> np.ndarray:
        """Queries at the greatest norm, which leaves the order of products as it is."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.column_stack([queries / norms, np.zeros(len(queries))])

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` nearest centres of each point and their distances, nearest first.

        A best-first walk over the graph, for all points at once: each step
        opens every point's nearest centre not yet opened, and a walk ends
        when all of its ``width`` best are.
        """
        rows = np.arange(len(points))[:, None]
        width = min(width, len(self.centres))

        def distance(nodes: np.ndarray) -> np.ndarray:
            return np.linalg.norm(self.centres[nodes] - points[:, None, :], axis=2)

        seen = np.zeros((len(points), len(self.centres)), bool)
        best = np.zeros((len(points), 1), int)
        far = distance(best)
        opened = np.zeros(best.shape, bool)
        seen[:, 0] = True
        while not (opened | np.isinf(far)).all():
            at = np.argmin(np.where(opened, np.inf, far), axis=1)[:, None]
            opened[rows, at] = True
            new = self.links[best[rows, at][:, 0]]
            d = np.where(seen[rows, new], np.inf, distance(new))
            seen[rows, new] = True
            best, far = np.hstack([best, new]), np.hstack([far, d])
            opened = np.hstack([opened, np.zeros(new.shape, bool)])
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            best, far, opened = best[rows, order], far[rows, order], opened[rows, order]
        return best, far

    def lists(self, points: np.ndarray, width: int, ratio: float) -> list[np.ndarray]:
        """The centres within ``ratio`` times the distance of each point's nearest."""
        found = []
        for at in range(0, len(points), 1000):
            best, far = self.nearest(points[at:at + 1000], width)
            near = np.isfinite(far) & (far <= ratio * far[:, :1] + 1e-12)
            found += [b[n].astype("i4") for b, n in zip(best, near)]
        return found

    def vector_lists(self, vectors: np.ndarray) -> list[np.ndarray]:
        return self.lists(self.lifted(vectors), MAX_COPIES, self.border)

    def query_lists(self, queries: np.ndarray) -> list[np.ndarray]:
        return self.lists(self.directed(queries), len(self.centres), self.ratio)


def fit_index(sample: np.ndarray, norm: float, rows: int, neighbours: int) -> ListIndex:
    """An index for ``rows`` vectors of at most ``norm``, fitted on ``sample``."""
    wanted = min(rows / LIST_ROWS, MAX_LISTS, len(sample) / 16)
    index = ListIndex(np.empty(0), np.empty(0), norm)
    index.centres = halved(index.lifted(sample), 1 << max(0, int(np.ceil(np.log2(max(1, wanted))))))
    gaps = np.linalg.norm(index.centres[:, None] - index.centres[None], axis=2) \
        if len(index.centres) <= 256 else np.stack(
            [np.linalg.norm(index.centres - c, axis=1) for c in index.centres])
    near = np.argsort(gaps, axis=1, kind="stable")[:, :GRAPH_LINKS + 1]
    # Links to the next centres in order of the halving keep the graph in one piece.
    ring = (np.arange(len(near))[:, None] + [1, len(near) // 2]) % len(near)
    links = np.hstack([near, ring])
    for own, row in enumerate(links):
        # A repeated link would put a centre in a walk twice; a centre's own is skipped.
        repeated = np.ones(len(row), bool)
        repeated[np.unique(row, return_index=True)[1]] = False
        row[repeated] = own
    index.links = links

    queries = sample[:SAMPLE_QUERIES]
    products = queries @ sample.T
    products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    true = np.argsort(-products, axis=1)[:, :neighbours]
    far = np.stack([np.linalg.norm(index.centres - p, axis=1) for p in index.directed(queries)])
    far /= np.maximum(far.min(axis=1, keepdims=True), 1e-12)
    choices = []
    for border in BORDER_RATIOS:
        index.border = border
        copies = index.vector_lists(sample)
        needed = [row[copies[i]].min() for row, own in zip(far, true, strict=True) for i in own]
        ratio = float(np.quantile(needed, SAMPLE_RECALL)) if needed else np.inf
        size = np.bincount(np.concatenate(copies), minlength=len(index.centres))
        choices.append(((far <= ratio) @ size / len(sample), border, ratio))
    index.scored, index.border, index.ratio = min(
        (float(share.mean()), border, ratio) for share, border, ratio in choices)
    return index


def _as_matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("f8")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero ``embedding`` of the usual length."""
    parts = F.col("embedding")
    finite = F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda v: v != 0))
    usual = rows.groupBy(F.size(parts).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(parts) == (usual["n"] if usual else 0))


def _cells(rows: DataFrame, sizes: DataFrame, vector: str, own: str, other: str) -> DataFrame:
    """Deal a list's rows over its ``own`` blocks, and copy each to all ``other`` blocks."""
    block = F.pmod(F.xxhash64(vector, F.lit(own)), F.col(f"{own}s")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
    return (rows.join(F.broadcast(sizes), "list")
            .select(*rows.columns, block.alias(own), every.alias(other)))


def nearest_vectors(vectors: DataFrame, is_query: Column,
                    neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest of all other vectors to each query.

    Equal vectors are searched once and stand for all of their ids; of each
    only the least ids can matter, and no more are kept.  Equal scores go to
    the smaller id.  Rows that repeat an id count once, and a query never
    finds its own id.  Rows that :func:`usable` leaves out take no part.
    """
    rows = usable(vectors)
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = settled(
        rows.distinct().withColumn("n", F.row_number().over(by_vector))
        .where(F.col("n") <= neighbours + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") ** 2)
    whole = distinct.agg(F.count("*").alias("n"), F.max(F.sqrt(squares)).alias("norm")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not whole["n"]:
        return vectors.sparkSession.createDataFrame([], result)
    sample = (distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS)
              .select("embedding").toPandas())
    index = fit_index(_as_matrix(sample["embedding"]), whole["norm"], whole["n"], neighbours)

    @F.pandas_udf("array<int>")
    def vector_lists(v: pd.Series) -> pd.Series:
        return pd.Series(index.vector_lists(_as_matrix(v)))

    @F.pandas_udf("array<int>")
    def query_lists(v: pd.Series) -> pd.Series:
        return pd.Series(index.query_lists(_as_matrix(v)))

    queries = settled(rows.where(is_query).distinct().select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")))
    listed = settled(distinct.select("embedding", "ids",
                                     F.explode(vector_lists("embedding")).alias("list")))
    asked = settled(queries.select("query").distinct()
                    .select("query", F.explode(query_lists("query")).alias("list")))
    # One row per list, MAX_LISTS at most.
    sizes = (listed.groupBy("list").agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("parts"))
             .join(asked.groupBy("list").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int")
                                              .alias("turns")), "list"))
    sizes = settled(sizes)
    cell = ["list", "part", "turn"]

    def score(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            products = _as_matrix(wanted["query"]) @ _as_matrix(candidates["embedding"]).T
            least = np.array([i[0] for i in candidates["ids"]])
            k = min(neighbours + 1, len(least))
            floor = -np.partition(-products, k - 1, axis=1)[:, k - 1]
            for query, row, low in zip(wanted["query"], products, floor):
                best = np.flatnonzero(row >= low)
                best = best[np.lexsort((least[best], -row[best]))][:k]
                found.append((query, [{"far": -row[i], "ids": candidates["ids"].iat[i]}
                                      for i in best]))
        return pd.DataFrame(found, columns=["query", "best"])

    scored = (_cells(listed, sizes, "embedding", "part", "turn").groupBy(*cell)
              .cogroup(_cells(asked, sizes, "query", "turn", "part").groupBy(*cell))
              .applyInPandas(score, "query array<float>, "
                                    "best array<struct<far: double, ids: array<bigint>>>"))
    # A vector can come from as many lists as it has copies.
    merged = scored.groupBy("query").agg(F.slice(
        F.array_sort(F.flatten(F.collect_list("best"))), 1, MAX_COPIES * (neighbours + 1))
        .alias("best"))
    pairs = (queries.join(merged, "query")
             .select("query_id", F.inline("best"))
             .select("query_id", (-F.col("far")).alias("score"), F.explode("ids").alias("vec_id"))
             .where("vec_id != query_id")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(ranks))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = corpus_table(spark, base, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_EVERY == 0)
