"""Placement of rows on storage shards by a hierarchical weighted hash tree.

A row descends from the region to the rack to the shard.  At every level
each child draws a number from a hash of the row's key and the child's name,
scaled by the child's weight, and the highest draw wins.  A draw depends on
nothing but the key and the child, so changing one child's weight moves rows
only into or out of that child: movement stays inside the subtrees whose
weights change.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, numbered


class Shard(NamedTuple):
    """A leaf of the tree; a rack or region weighs what its shards weigh."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def layout(shards: int, regions: int = 2, racks: int = 3, per_rack: int = 4) -> list[Shard]:
    """The tree for ``shards`` equal shards.

    The first ``regions * racks * per_rack`` fill a grid.  Every later shard
    opens a region of its own, so adding it changes no older subtree's weight
    and rows move only into the new shard.
    """
    grid = regions * racks * per_rack
    return [Shard(f"r{n // (racks * per_rack)}", f"k{n // per_rack}", n) if n < grid
            else Shard(f"r+{n}", f"k+{n}", n) for n in range(shards)]


def _winner(key: Column, children: dict[str, float]) -> Column:
    """The child with the highest weighted draw for ``key``.

    ``ln(u) / weight`` with u uniform in (0, 1] is the negated arrival time
    of an exponential clock with that rate, so each child wins in proportion
    to its weight.
    """
    options = F.array(*[F.struct(F.lit(c).alias("child"), F.lit(float(w)).alias("weight"))
                        for c, w in sorted(children.items()) if w > 0])

    def draw(option: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, option["child"]), 11)
        uniform = (bits.cast("double") + 1) / F.lit(float(1 << 53))
        return F.struct((F.log(uniform) / option["weight"]).alias("draw"),
                        option["child"].alias("child"))

    return F.array_max(F.transform(options, draw))["child"]


def place(df: DataFrame, key: str, shards: list[Shard], name: str) -> DataFrame:
    """Add column ``name``: the shard number of each row, by ``key`` alone.

    Null keys count as one more key value and so share a shard.  Shards of
    weight 0 take no rows.
    """
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    leaves: dict[str, dict[str, float]] = defaultdict(dict)
    for s in shards:
        regions[s.region] += s.weight
        racks[s.region][f"{s.region}/{s.rack}"] += s.weight
        leaves[f"{s.region}/{s.rack}"][str(s.number)] = s.weight

    def descend(at: Column, below: dict[str, dict[str, float]]) -> Column:
        chosen = F.lit(None).cast("string")
        for parent, children in below.items():
            if sum(children.values()) > 0:
                chosen = F.when(at == parent, _winner(F.col(key), children)).otherwise(chosen)
        return chosen

    return (df.withColumn("_region", _winner(F.col(key), regions))
            .withColumn("_rack", descend(F.col("_region"), racks))
            .withColumn(name, descend(F.col("_rack"), leaves).cast("int"))
            .drop("_region", "_rack"))


def shard_documents(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Every document's shard, its slot there, and its shard once one more is added.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text has none).  A
    repeated document id puts its rows on one shard, in slots of their own.
    """
    docs = corpus_table(spark, base, "documents", "doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = place(sized, "doc_id", layout(shards), "shard")
    return (place(numbered(placed, "shard", ["doc_id"], "slot"),
                  "doc_id", layout(shards + 1), "grown_shard")
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    F.col("slot").cast("long"), "grown_shard"))
