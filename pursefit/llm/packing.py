"""Packing token sequences into training sequences of one length, with few gaps.

Only the number of pieces of each length matters for a plan, and there are no
more lengths than tokens in a sequence.  So Spark counts the lengths, the plan
is made from that small table, and every piece then finds its place by its
length and its number among the pieces of that length.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, numbered, settled
from pursefit.llm.words import Known, WordSplitter, spelled, vocabulary_path

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
CACHED_WORDS = 400_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class TokenIds(Known):
    """The ids of each word as little-endian bytes."""

    def __init__(self, path: str) -> None:
        super().__init__(CACHED_WORDS)
        self.splitter = WordSplitter(path)
        self.model = self.splitter.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        special = self.splitter.special.get(word)
        ids = [special] if special is not None else \
            [t.id for t in self.model.tokenize(spelled(word))]
        return self.keep(word, np.array(ids, "<u4").tobytes())

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.splitter.words(text)))


@functools.cache
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and the separator, cut only where longer than ``capacity``.

    Takes ``doc_id`` and ``text``; a null text is an empty one.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = token_ids(vocabulary)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                tokens = ids.of(text or "") + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    # A nullable integer column would reach pandas as floats; text keeps it exact.
    keyed = docs.select(F.col("doc_id").cast("string"), "text")
    return keyed.mapInPandas(cut, PIECES)


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that add up to ``gap``, the longest first.

    ``left[n]`` is how many pieces of length n are left.  Availability is the
    index: the complement of a length, or of a sum, is looked up in it.
    """
    if gap < len(left) and left[gap]:
        return (gap,)

    def pair(total: int, longest: int) -> tuple[int, ...]:
        first = np.arange(min(longest, total - 1), (total - 1) // 2, -1)
        second = total - first
        ok = (left[first] > 0) & (left[second] > (first == second))
        return (int(first[ok][0]), int(second[ok][0])) if ok.any() else ()

    if found := pair(gap, gap - 1):
        return found
    for first in np.flatnonzero(left[:max(gap - 1, 0)])[::-1]:
        if 3 * first < gap:
            break
        left[first] -= 1
        rest = pair(gap - int(first), int(first))
        left[first] += 1
        if rest:
            return (int(first), *rest)
    return ()


def packing_plan(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; uses every piece once.

    The longest piece left opens a sequence.  Its gap is filled exactly if
    one to three lengths can; otherwise the longest piece that fits goes in
    and the smaller gap is tried again.  A pattern is repeated while all of its
    lengths last, so the plan has about as many patterns as there are lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        left[length] = count
    plan = []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        pattern = [longest]
        left[longest] -= 1
        gap = capacity - longest
        while gap:
            fill = exact_fill(left, gap)
            if not fill:
                fitting = np.flatnonzero(left[1:gap + 1])
                if not len(fitting):
                    break
                fill = (int(fitting[-1]) + 1,)
            for length in fill:
                left[length] -= 1
            pattern += fill
            gap -= sum(fill)
        uses = Counter(pattern)
        more = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= more * k
        plan.append((tuple(pattern), more + 1))


def placements(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For runs of pieces of one length: the first sequence they go to, and where in it."""
    used: Counter[int] = Counter()
    first_sequence = 0
    rows = []
    for pattern, sequences in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + sequences, first_sequence, offset))
            used[length] += sequences
            offset += length
        first_sequence += sequences
    return pd.DataFrame(rows, columns=["length", "run_start", "run_end", "sequence", "offset"],
                        dtype="int64")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Takes ``doc_id`` and ``piece`` to number equal lengths by.
    """
    pieces = settled(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        placements(packing_plan(counts, capacity)),
        "length long, run_start long, run_end long, sequence long, offset long")
    ranked = numbered(pieces, "length", ["doc_id", "piece"], "_rank").alias("p")
    # The runs number a few for each length, whatever the input holds.
    found = ranked.join(F.broadcast(runs.alias("r")), on=[
        F.col("p.length") == F.col("r.length"),
        F.col("_rank") >= F.col("run_start"), F.col("_rank") < F.col("run_end")])
    return found.select(*[f"p.{c}" for c in pieces.columns],
                        (F.col("sequence") + F.col("_rank") - F.col("run_start"))
                        .alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with the training sequence and offset each is packed at.

    A null or empty text is a piece of the separator alone; rows that repeat an
    id are packed each.
    """
    docs = corpus_table(spark, base, "documents", "doc_id", "text")
    return pack(token_pieces(docs, vocabulary_path(vocabulary)))
