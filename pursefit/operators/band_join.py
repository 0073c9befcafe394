"""Band joins: pairs whose date and amount differences lie in closed ranges.

A condition such as ``0 <= bank.date - shared.date <= 20`` has no equality,
so Spark would plan a nested loop.  Each band is turned into an equality on a
bucket number: the left row falls in bucket ``floor(x / w)`` and the right row
is copied into every bucket its range ``[y + lo, y + hi]`` touches, which with
``w = hi - lo + 1`` (days) or ``w = hi - lo`` (money in cents) is at most two.
The exact band stays in the join condition, and every pair meets in exactly
one bucket, so inner and left joins keep their meaning without a distinct.
The bucket keys also split a hot owner's rows over many join keys, so one
owner holding a third of the data does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """``lo <= left - right <= hi`` on two columns of the same kind.

    ``kind`` is ``"date"`` (difference in days) or ``"money"`` (two-decimal
    amounts, bucketed in cents).
    """

    left: str
    right: str
    lo: int | Decimal
    hi: int | Decimal
    kind: str = "date"

    def units(self, c: Column) -> Column:
        if self.kind == "date":
            return F.unix_date(c).cast("long")
        return (c * 100).cast("long")

    def scaled(self, v) -> int:
        return int(v) if self.kind == "date" else int(Decimal(v) * 100)

    @property
    def width(self) -> int:
        lo, hi = self.scaled(self.lo), self.scaled(self.hi)
        return (hi - lo + 1) if self.kind == "date" else max(hi - lo, 1)

    def exact(self, left: Column, right: Column) -> Column:
        if self.kind == "date":
            diff = F.datediff(left, right)
        else:
            diff = left - right
        return diff.between(F.lit(self.lo), F.lit(self.hi))


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def floor_div(x: Column, w: int | Column) -> Column:
    """Integer floor division, exact for negative values."""
    # x - pmod(x, w) is a multiple of w, so the quotient is exact.
    return ((x - F.pmod(x, _c(w))) / _c(w)).cast("long")


def bucket_of(x: Column, width: int | Column) -> Column:
    return floor_div(x, width)


def buckets_covering(y: Column, lo: int | Column, hi: int | Column,
                     width: int | Column) -> Column:
    """Buckets touched by the closed range ``[y + lo, y + hi]``."""
    return F.sequence(floor_div(y + _c(lo), width), floor_div(y + _c(hi), width))


def band_join(left: DataFrame, right: DataFrame,
              on: Sequence[tuple[str, str]], bands: Sequence[Band],
              how: str = "inner", condition: Column | None = None) -> DataFrame:
    """Join ``left`` and ``right`` on equal keys ``on`` (pairs of left and
    right column names), every band in ``bands`` and ``condition``.

    Column names of the two sides must not overlap.  ``how`` is ``inner`` or
    ``left``; right rows whose band columns are null can never match and are
    dropped before the shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported band join type {how!r}")
    lcols, rcols = list(left.columns), list(right.columns)
    lk, rk = [], []
    for i, b in enumerate(bands):
        lname, rname = f"_lbk{i}", f"_rbk{i}"
        left = left.withColumn(lname, bucket_of(b.units(F.col(b.left)), b.width))
        right = right.where(F.col(b.right).isNotNull()).withColumn(
            rname, F.explode(buckets_covering(
                b.units(F.col(b.right)), b.scaled(b.lo), b.scaled(b.hi), b.width)))
        lk.append(lname)
        rk.append(rname)
    cond = None
    for lc, rc in list(on) + list(zip(lk, rk)):
        term = left[lc] == right[rc]
        cond = term if cond is None else cond & term
    for b in bands:
        cond = cond & b.exact(left[b.left], right[b.right])
    if condition is not None:
        cond = cond & condition
    joined = left.join(right, cond, how)
    return joined.select(*[left[c] for c in lcols], *[right[c] for c in rcols])
