"""Keyed merges of increments into stored tables.

Stored tables are append-only.  An increment is deduplicated by arrival
order (the first landing of a key wins) and then stripped of keys the stored
table already holds, so the stored row always wins and replaying a batch
appends nothing.  Both steps are aggregations or joins on the key, so they
pre-aggregate on the map side and spread over all executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  times: str | None = None) -> DataFrame:
    """Keep, per ``keys``, the row with the least ``order`` tuple.

    ``times`` names a column to add, the number of rows that had the key.

    Written as ``min(struct(order..., row...))`` so Spark combines partial
    minima before the shuffle: a key with millions of copies costs one row
    per map task on the wire, not millions.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    counts = [F.count("*").alias(times)] if times else []
    out = df.groupBy(*keys).agg(best.alias("_first"), *counts)
    return out.select(*[c if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns],
                      *([times] if times else []))


def last_per_key(df: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order`` tuple."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    out = df.groupBy(*keys).agg(best.alias("_last"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def new_keys_only(candidates: DataFrame, stored: DataFrame,
                  keys: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose key the stored table does not hold.

    Keys compare null-safely, so a null id is a key like any other.

    An anti join can only broadcast its stored side, which is the large one.
    So the stored keys are first cut down to those that the candidates have:
    an increment small enough to broadcast finds them where they lie, and
    only they are shuffled.  For a large increment both joins share one
    shuffle of the keys.
    """
    held = stored.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    wanted = candidates.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys])
    held = held.join(wanted, [F.col(f"_held_{k}").eqNullSafe(F.col(f"_wanted_{k}")) for k in keys],
                     "left_semi")
    return candidates.join(held, [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys],
                           "left_anti")


def collapse_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Collapse identical rows into one with a copy count.

    Jobs whose result is a function of a row's content (such as choosing one
    best match per bank row) work on distinct rows and expand the copies
    afterwards, which needs no per-row identifier.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def expand_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Undo :func:`collapse_copies`: repeat each row ``copies`` times."""
    cols = [c for c in df.columns if c != copies]
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*cols))
