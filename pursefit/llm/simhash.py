"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two 64-bit fingerprints that differ in at most r bits agree on all but r of
any r + k equal slices.  Every choice of k slices therefore names a shard in
which near fingerprints meet.  Each shard builds a BK-tree, whose children
hang at their integer Hamming distance from the parent, and a search follows
only the edges that the triangle inequality leaves open.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pursefit.llm.components import connected_components
from pursefit.llm.tables import corpus_table, settled

SHINGLE_WORDS = 3
MAX_BITS = 2
SLICES = 6
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: bit i is set if most hashes set it.

    ASCII capitals are lowered and words end at ASCII white space.  Fewer
    words than a shingle make one shingle; no word at all gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else iter([b" ".join(words)])
    total, ones = 0, np.zeros(64, np.int64)
    while chunk := [xxh64_intdigest(s, HASH_SEED)
                    for s in itertools.islice(shingles, HASHES_AT_ONCE)]:
        hashes = np.array(chunk, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(chunk)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


class BKTree:
    """Distinct integers, each stored below its parent at their Hamming distance."""

    def __init__(self) -> None:
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def near(self, value: int, radius: int) -> list[int]:
        """All stored values within ``radius`` bits of ``value``."""
        found = []
        open_nodes = [] if self.root is None else [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            if len(children) <= 2 * radius:
                open_nodes += [c for d, c in children.items() if abs(d - distance) <= radius]
            else:
                open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1)
                               if d in children]
        return found

    def add(self, value: int) -> None:
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        node = self.root
        while (below := self.children[node].get(distance := (node ^ value).bit_count())) is not None:
            node = below
        self.children[node][distance] = value


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs within ``radius`` bits that connect all values so connected, and no more."""
    tree = BKTree()
    parent: dict[int, int] = {}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    links = []
    for value in values:
        parent[value] = value
        for other in tree.near(value, radius):
            if (a := top(value)) != (b := top(other)):
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                  "u8").astype("i8"))

    return prints(text)


def _shards(bits: int, slices: int) -> Column:
    """The shard names of a fingerprint: its bits in all but ``bits`` of the slices."""
    edges = [round(64 * i / slices) for i in range(slices + 1)]
    masks = [sum(((1 << (hi - lo)) - 1) << lo for lo, hi in itertools.pairwise(edges)
                 if (lo, hi) not in left_out)
             for left_out in itertools.combinations(itertools.pairwise(edges), bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
                     for i, m in enumerate(signed)])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, slices: int = SLICES) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    A shard fixes all but ``max_bits`` of the slices, which bounds it: with
    the defaults at most 2**22 distinct fingerprints share one, however many
    documents there are.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"]
                     for link in spanning_links(members.tolist(), max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    shards = (prints.select("fingerprint").distinct()
              .select("fingerprint", F.explode(_shards(max_bits, slices)).alias("shard"))
              .groupBy("shard").agg(F.collect_list("fingerprint").alias("members"))
              .where(F.size("members") > 1))
    return shards.select("members").mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint, its group's root fingerprint and least document id.

    ``text_hash`` tells texts that share an id apart.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and groups follow links of links.  Null texts and
    texts without a word have fingerprint 0 and are linked like any other.
    Null ids are passed over when the least id is taken.
    """
    prints = settled(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    roots = connected_components(near_links(prints, max_bits)).withColumnRenamed(
        "node", "fingerprint")
    known = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
             .join(roots, "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = known.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(known.join(groups, "root").select("fingerprint", "root", "component_id"),
                       "fingerprint")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the least id of each near-duplicate group, with its own columns.

    Null ids come last.  Of rows that repeat an id and its text one stays.
    """
    spot = F.struct(F.col("doc_id").isNull().alias("_last"), F.col("doc_id").alias("_id"),
                    F.col("text_hash").alias("_text"))
    chosen = (near_duplicates(docs, shingle_words, max_bits)
              .groupBy("root").agg(F.min(spot).alias("spot"))
              .select("spot._last", F.coalesce("spot._id", F.lit(0)).alias("_id"), "spot._text"))
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("own")
    keys = ["_last", "_id", "_text"]
    return (docs.select(F.col("doc_id").isNull().alias("_last"),
                        F.coalesce("doc_id", F.lit(0)).alias("_id"),
                        F.xxhash64("text").alias("_text"), own)
            .join(chosen, keys, "left_semi").dropDuplicates(keys).select("own.*"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the id of its near-duplicate group."""
    groups = near_duplicates(corpus_table(spark, base, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")
