"""Toxicity categories from a chain of linear models.

The categories are some kinds of toxic text, which training finds by itself,
and then toxic text as such.  They are predicted one after the other, and each
model also sees the probabilities of the categories before it.  In training
those come from models that had not seen the document, as they will in use.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, free_names
from pursefit.llm.words import Known

# Toxic documents are told apart by which telling words they use together.
KINDS = 3
OVERALL = "toxic"
CHAIN = (*[f"kind_{i + 1}" for i in range(KINDS)], OVERALL)

# The models are fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 6000
FEATURES = 400
HASHED = 1 << 20
START_LETTERS = (3, 4, 5, 6, 7)
MIN_DOCUMENTS = 3
FOLDS = 3
RIDGE = 0.3
# The verdict's threshold: exceeded by this share of unseen clean documents at most,
# and never lower than MIN_PROBABILITY.
CLEAN_REJECTED = 0.005
MIN_PROBABILITY = 0.3
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 1000

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its starts, which inflected forms share."""
    return [crc32(word.encode()) % HASHED] + [
        crc32(f"{word[:n]}-".encode()) % HASHED for n in START_LETTERS if len(word) >= n]


def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text."""
    found: set[int] = set()
    for word in {*_WORD.findall((text or "").lower())}:
        found.update(word_features(word))
    return np.fromiter(found, "i4", len(found))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
        curve[np.diag_indices_from(curve)] += penalty
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def telling_features(documents: Sequence[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The features most over-represented in toxic documents, by a two-sample z score."""
    n = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())])
    of = np.repeat(toxic, np.array([len(d) for d in documents], int))
    features = np.concatenate([np.empty(0, "i4"), *documents]).astype("i4")
    clean, bad = (np.bincount(features[of == c], minlength=HASHED) for c in (False, True))
    share = (clean + bad) / n.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n).sum())
    z = np.where(bad >= MIN_DOCUMENTS, (bad / n[1] - clean / n[0]) / spread, 0)
    best = np.argsort(-z, kind="stable")[:FEATURES]
    return np.sort(best[z[best] > 4])


def one_hot(documents: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """A row for each document with 1 for every one of the ``features`` it has."""
    x = np.zeros((len(documents), len(features)), "i1")
    for row, found in zip(x, documents, strict=True):
        row[np.flatnonzero(np.isin(features, found))] = 1
    return x


def kinds_of(x: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """For each column of ``x`` the kind it belongs to, by how often columns occur together.

    The most frequent column is the first kind's centre; each further centre
    is frequent and rarely seen with those before it.
    """
    x = x.astype("f4")
    often = x.sum(axis=0)
    together = x.T @ x / np.sqrt(np.outer(often, often) + 1e-9)
    centres = [int(often.argmax())]
    while len(centres) < kinds:
        centres.append(int((often * (1 - together[centres].max(axis=0))).argmax()))
    return together[centres].argmax(axis=0)


def category_labels(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels in the order of ``CHAIN`` for documents with the telling features ``x``.

    A clean document is of no kind.  A toxic one is of each kind whose words
    it uses, which is unknown (nan) if it uses none.
    """
    labels = np.zeros((len(x), len(CHAIN)))
    labels[:, -1] = toxic
    if toxic.any() and x.shape[1]:
        kind = kinds_of(x[toxic])
        found = np.stack([x[:, kind == k].any(axis=1) for k in range(KINDS)], axis=1)
        labels[:, :-1] = np.where(found.any(axis=1, keepdims=True), found, np.nan)
        labels[~toxic, :-1] = 0
    return labels


@dataclass
class Chain:
    """A fitted chain: the features it reads, a weight vector per category, a threshold."""

    features: np.ndarray
    weights: list[np.ndarray]
    threshold: float
    known: Known = field(default_factory=lambda: Known(CACHED_WORDS), repr=False)

    def __post_init__(self) -> None:
        self.column = {f: i for i, f in enumerate(self.features.tolist())}

    def text_matrix(self, texts: pd.Series) -> np.ndarray:
        """Like :func:`one_hot`, with each word's part in it looked up once a process."""
        x = np.zeros((len(texts), len(self.features)), "f4")
        for row, text in zip(x, texts):
            for word in {*_WORD.findall((text or "").lower())}:
                at = self.known.get(word)
                if at is None:
                    at = self.known.keep(word, tuple(
                        self.column[f] for f in word_features(word) if f in self.column))
                if at:
                    row[list(at)] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category, each fed to the models after it."""
        for w in self.weights:
            x = np.column_stack([x, probability(x, w)])
        return x[:, len(self.features):]


def fit_chain(documents: Sequence[np.ndarray], toxic: np.ndarray) -> Chain:
    """Fit a chain on the feature arrays of documents and whether each is toxic.

    What later models learn from, and what sets the threshold, are
    probabilities from models that had not seen the document: neither their
    weights nor their choice of features.  A category seen in one class only
    gets a constant model.
    """
    chain = Chain(telling_features(documents, toxic), [], 1.0)
    x = one_hot(documents, chain.features)
    fold = np.arange(len(x)) % FOLDS
    own = []
    for f in range(FOLDS):
        seen = fold != f
        chosen = telling_features([d for d, s in zip(documents, seen, strict=True) if s], toxic[seen])
        own.append(one_hot(documents, chosen))
    before = np.empty((len(x), 0))
    for y in category_labels(x, toxic).T:
        judged = ~np.isnan(y)
        unseen = np.zeros(len(x))
        if len({*y[judged]}) < 2:
            weights = np.zeros(x.shape[1] + before.shape[1] + 1)
            weights[-1] = 30 if (y[judged] == 1).any() else -30
            unseen[:] = probability(before[:, :0], weights[-1:])
        else:
            weights = fit_logistic(np.column_stack([x, before])[judged], y[judged])
            for f, of_fold in enumerate(own):
                rows, wide = judged & (fold != f), np.column_stack([of_fold, before])
                unseen[fold == f] = probability(wide[fold == f], fit_logistic(wide[rows], y[rows]))
        chain.weights.append(weights)
        before = np.column_stack([before, unseen])
    if (~toxic).any() and toxic.any():
        chain.threshold = max(MIN_PROBABILITY, float(
            np.quantile(before[~toxic, -1], 1 - CLEAN_REJECTED)))
    return chain


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Chain:
    """Fit the chain on a bounded sample of labelled documents.

    The sample is the ``per_class`` least hashes of document ids in either class.
    A document labelled both ways counts as clean; null labels are passed over.
    """
    judged = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min("toxic").alias("toxic")))
    chosen = [judged.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_class) for c in (0, 1)]

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).tobytes() for t in texts], dtype=object)

    # A repeated id could bring in any number of rows, so the rows are bounded as well.
    sample = (docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")
              .limit(2 * per_class)
              .select("doc_id", "toxic", features("text").alias("features")).toPandas()
              .sort_values("doc_id", key=lambda ids: ids * 2654435761 % (1 << 32)))
    return fit_chain([np.frombuffer(f, "i4") for f in sample["features"]],
                     sample["toxic"].to_numpy() == 1)


def toxicity(text: Column, chain: Chain) -> Column:
    """A struct of each category's probability and the verdict ``is_toxic``.

    Null and empty texts are scored like a text without any telling word, and
    equal texts alike.
    """
    threshold = chain.threshold
    # A model of a few thousand numbers, whatever the corpus holds.
    shared = SparkSession.active().sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"{c} double" for c in CHAIN) + ", is_toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = [model.probabilities(model.text_matrix(texts.iloc[i:i + TEXTS_AT_ONCE]))
                 for i in range(0, len(texts), TEXTS_AT_ONCE)]
        out = pd.DataFrame(np.vstack([np.empty((0, len(CHAIN))), *found]), columns=CHAIN)
        return out.assign(is_toxic=out[OVERALL] > threshold)

    return score.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's category probabilities and whether it counts as toxic.

    Null texts are scored like empty ones, and rows that repeat an id each by
    their own text.
    """
    docs = corpus_table(spark, base, "documents", "doc_id", "text")
    chain = train(docs, corpus_table(spark, base, "labels", "doc_id", "toxic"))
    return docs.select("doc_id", toxicity(F.col("text"), chain).alias("t")).select("doc_id", "t.*")


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that do not count as toxic, with their own columns.

    Null ids and repeated rows are judged by their text like any other.
    """
    found, = free_names(docs, 1)
    scored = docs.withColumn(found, toxicity(F.col("text"), train(docs, labels)))
    return scored.where(~F.col(found)["is_toxic"]).select(*docs.columns)
