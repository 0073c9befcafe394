"""Nearest values of the days around a date, and one-to-one matching by nearness.

Neighbours are found in sorted order, so candidate pairs are never built.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An owner with more rows is matched by ranges of values, of which there are at most so many.
RANGE_ROWS = 20_000
MOST_RANGES = 256


def nearest_in_days(wanted: DataFrame, offered: DataFrame, days: tuple[int, int],
                    tolerance: Decimal) -> DataFrame:
    """Per row of ``wanted`` the nearest value that ``offered`` has around its date.

    ``wanted`` has distinct (owner_id, date, amount); ``offered`` has owner_id,
    date, value and id, and a row of it counts if it is dated ``days[0]`` to
    ``days[1]`` days before the wanted date.  Adds ``best``, a struct of gap,
    place, id and value: the least gap, then the day nearest to
    ``days[0]`` (``place`` days from it), then the least id.  Rows without an
    offer within ``tolerance`` are left out.  A column ``ids`` of ``wanted``,
    never null, comes back as it is.

    Of one owner, day and value only the least id can win.  Each wanted amount
    then looks at one neighbour below and one above it per day, which a running
    window finds in sorted order, so no pairs are built.
    """
    offers = (offered.groupBy("owner_id", F.col("date").alias("day"), "value")
              .agg(F.min("id").alias("id"))
              .select("owner_id", "day", "value", F.struct("id", "value").alias("offer"),
                      F.lit(None).cast("int").alias("place"), F.lit(None).cast("int").alias("lag")))
    kept = [c for c in wanted.columns if c == "ids"]
    asks = (wanted.select("owner_id", "date", F.col("amount").alias("value"), *kept,
                          F.posexplode(F.sequence(*map(F.lit, days))).alias("place", "lag"))
            .select("owner_id", F.date_sub("date", F.col("lag")).alias("day"), "value",
                    F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"),
                    "place", "lag",
                    # One of the days brings them back.
                    *[F.when(F.col("place") == 0, F.col(c)).alias(c) for c in kept]))
    day = Window.partitionBy("owner_id", "day")
    to_here = (Window.unboundedPreceding, Window.currentRow)
    near = F.array(F.last("offer", True).over(day.orderBy("value").rangeBetween(*to_here)),
                   F.last("offer", True).over(day.orderBy(F.desc("value")).rangeBetween(*to_here)))
    gaps = F.transform("near", lambda o: F.when(
        F.abs(o["value"] - F.col("value")) <= F.lit(tolerance),
        F.struct(F.abs(o["value"] - F.col("value")).alias("gap"), F.col("place").alias("place"),
                 o["id"].alias("id"), o["value"].alias("value"))))
    has_kept = [F.col(c).isNotNull() for c in kept] or [F.lit(False)]
    return (offers.unionByName(asks, allowMissingColumns=True).withColumn("near", near).where("lag is not null")
            .select("owner_id", F.date_add("day", F.col("lag")).alias("date"),
                    F.col("value").alias("amount"), F.array_min(gaps).alias("best"), *kept)
            .where(F.col("best").isNotNull() | has_kept[0])
            .groupBy("owner_id", "date", "amount")
            .agg(F.min("best").alias("best"), *[F.max(c).alias(c) for c in kept])
            .where("best is not null"))


def _in_cents(rows: DataFrame) -> DataFrame:
    """Distinct whole rows by day number and cents, with the least and most cents of their id."""
    own = Window.partitionBy("owner_id", "id")
    return (rows.select("owner_id", "id", F.unix_date("date").alias("day"),
                        (F.col("value") * 100).cast("long").alias("cents"))
            .dropna().distinct()
            .withColumns({"least": F.min("cents").over(own), "most": F.max("cents").over(own)}))


def _ranges(sides: list[DataFrame], size: int) -> DataFrame:
    """Owners with more than ``size`` rows, with the ``cuts`` that part their values
    into ranges of about that many."""
    parts = F.least(F.ceil(F.col("rows") / size), F.lit(MOST_RANGES)).cast("int")
    quantiles = F.percentile_approx("cents", [i / MOST_RANGES for i in range(1, MOST_RANGES)])
    cuts = F.transform(F.sequence(F.lit(1), parts - 1), lambda i: F.element_at(
        "quantiles", (i * MOST_RANGES / parts).cast("int")))
    return (sides[0].select("owner_id", "cents").unionAll(sides[1].select("owner_id", "cents"))
            .groupBy("owner_id").agg(F.count("*").alias("rows"), quantiles.alias("quantiles"))
            .where(F.col("rows") > size).select("owner_id", F.array_distinct(cuts).alias("cuts")))


def _with_range(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Adds ``range``, and ``reach``: no value outside the range is as near as that.
    It is null for an owner with a single range, and -1 for an id with values in several."""
    def place(cents: str) -> Column:
        return F.coalesce(F.size(F.filter("cuts", lambda c: c <= F.col(cents))), F.lit(0))

    def cut(at: Column) -> Column:
        return F.get("cuts", at)

    reach = F.least(F.col("cents") - cut(F.col("range") - 1), cut(F.col("range")) - F.col("cents") - 1)
    return (rows.join(F.broadcast(ranges), "owner_id", "left")
            .withColumn("range", F.when(F.col("cuts").isNull(), 0).otherwise(place("cents")))
            .withColumn("reach", F.when(F.col("cuts").isNotNull() & (place("least") != place("most")),
                                        F.lit(-1).cast("long")).otherwise(reach))
            # New names, so that a table can also be matched with itself.
            .select(*[F.col(c).alias(c) for c in ("owner_id", "range", "id", "day", "cents", "reach")]))


class _Side:
    """Rows of one side in order of day and value, from which ids can be taken."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values(["day", "cents", "id"])
        self.rows: dict = {}
        self.reach: dict = {}
        self.spots: list[tuple[int, int]] = []
        self.ids: list[list] = []
        for name, day, cents, reach in zip(*(rows[c].tolist() for c in ("id", "day", "cents", "reach"))):
            if not self.spots or self.spots[-1] != (day, cents):
                self.spots.append((day, cents))
                self.ids.append([])
            self.ids[-1].append(name)
            self.rows.setdefault(name, []).append((day, cents))
            reach = math.inf if reach != reach or reach is None else reach
            self.reach[name] = min(reach, self.reach.get(name, math.inf))
        for ids in self.ids:
            ids.reverse()
        self.taken: set = set()
        # Where to look on from a spot whose ids are all taken.
        self.steps = {1: list(range(len(self.spots) + 1)), -1: list(range(len(self.spots) + 1))}

    def _open(self, at: int, step: int) -> int:
        """The first spot from ``at`` on that has an id left; may lie outside the list."""
        steps, passed = self.steps[step], []
        while 0 <= at < len(self.spots):
            ids = self.ids[at]
            while ids and ids[-1] in self.taken:
                ids.pop()
            if ids:
                break
            passed.append(at)
            at = steps[at] if steps[at] != at else at + step
        for spot in passed:
            steps[spot] = at
        return at

    def nearest(self, rows: list[tuple[int, int]], days: range, tolerance: int) -> tuple | None:
        """(gap, place in ``days``, id) of the best row left for any of ``rows``."""
        best = None
        for day, cents in rows:
            for place, lag in enumerate(days):
                at = bisect_left(self.spots, (day - lag, cents))
                for spot in (self._open(at, 1), self._open(at - 1, -1)):
                    if 0 <= spot < len(self.spots) and self.spots[spot][0] == day - lag:
                        gap = abs(self.spots[spot][1] - cents)
                        if gap <= tolerance and (best is None or (gap, place) <= best[:2]):
                            found = gap, place, self.ids[spot][-1]
                            best = found if best is None else min(best, found)
        return best


def _match_range(left: pd.DataFrame, right: pd.DataFrame, days: tuple[int, int],
                 tolerance: int) -> list[tuple]:
    """(left id, right id, gap, days) of the pairs that rows outside cannot change.

    Goes from an id to its nearest partner, on to that one's nearest, and so on.
    Every step is nearer than the one before, so the way ends at two that
    choose each other, or at an id that may have a nearer partner outside.
    """
    sides = _Side(left), _Side(right)
    # Seen from the right, the partner is the later one.
    spans = range(days[0], days[1] + 1), range(-days[0], -days[1] - 1, -1)
    pairs, waiting = [], (set(), set())
    start = int(len(sides[1].rows) < len(sides[0].rows))
    for first in sides[start].rows:
        way = [(start, first)]
        while way:
            side, name = way[-1]
            mine, other = sides[side], sides[1 - side]
            if name in mine.taken:
                way.pop()
                continue
            best = None if name in waiting[side] else other.nearest(
                mine.rows[name], spans[side], tolerance)
            if name in waiting[side] or (best or (tolerance,))[0] > mine.reach[name]:
                for at, passed in way:
                    waiting[at].add(passed)
                break
            if best is None:
                way.pop()
            elif len(way) > 1 and way[-2] == (1 - side, best[2]):
                mine.taken.add(name)
                other.taken.add(best[2])
                ids = (name, best[2]) if side == 0 else (best[2], name)
                pairs.append((*ids, best[0], best[1] + days[0]))
                del way[-2:]
            else:
                way.append((1 - side, best[2]))
    return pairs


def nearest_matching(left: DataFrame, right: DataFrame, days: tuple[int, int],
                     tolerance: Decimal) -> DataFrame:
    """One-to-one pairs of rows whose values differ by at most ``tolerance`` and
    whose right date is ``days[0]`` to ``days[1]`` days before the left one.

    The result is that of visiting all such pairs by gap, days, right id and
    left id, and accepting a pair when neither of its ids is taken.  Both
    tables have owner_id, id, date and value, a two-decimal amount; the result
    has owner_id, left_id, right_id, gap and days.

    Two ids that are each other's nearest partner are a pair that the visit
    accepts too, since it meets no other pair of theirs before.  Each owner's
    rows are matched together; those of a large owner by ranges of values, in
    which only pairs nearer than anything outside are settled.  What is left
    of such owners goes on in wider ranges.
    """
    cents = int(tolerance * 100)
    sides = [_in_cents(left).checkpoint(), _in_cents(right).checkpoint()]
    types = [side.schema["id"].dataType.simpleString() for side in sides]
    schema = f"owner_id long, left_id {types[0]}, right_id {types[1]}, gap long, days int"

    def match(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        pairs = _match_range(a, b, days, cents) if len(a) and len(b) else []
        return pd.DataFrame([(key[0], *p) for p in pairs],
                            columns=["owner_id", "left_id", "right_id", "gap", "days"])

    accepted, size = None, RANGE_ROWS
    while True:
        ranges = _ranges(sides, size).checkpoint()
        a, b = (_with_range(side, ranges).groupBy("owner_id", "range") for side in sides)
        chosen = a.cogroup(b).applyInPandas(match, schema).checkpoint()
        accepted = chosen if accepted is None else accepted.unionByName(chosen)
        if ranges.isEmpty():
            return accepted.withColumn(
                "gap", (F.col("gap") * F.lit(Decimal("0.01"))).cast("decimal(18,2)"))
        sides = [
            side.join(F.broadcast(ranges), "owner_id", "left_semi").join(
                chosen.select("owner_id", F.col(taken).alias("id")), ["owner_id", "id"],
                "left_anti").checkpoint()
            for side, taken in zip(sides, ("left_id", "right_id"))]
        size *= 4
