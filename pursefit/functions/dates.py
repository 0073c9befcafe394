"""Date parsing, period starts, shifts and relative window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; null when it is not a valid calendar date."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, "yyyy-MM-dd")


def local_date(text: Column | str) -> Column:
    """The calendar day written in the first ten characters of a timestamp text.

    No time-zone shift is applied, even when the text ends in ``Z``: the day is
    the one written, which for a local wall time is the local day.
    """
    c = F.col(text) if isinstance(text, str) else text
    return iso_date(F.substring(c, 1, 10))


def utc_instant(text: Column | str) -> Column:
    """An ISO instant text (``...Z`` or with an offset) as a timestamp."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("timestamp")


def local_datetime(text: Column | str) -> Column:
    """A wall-clock text without zone as ``timestamp_ntz``, to the microsecond."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("timestamp_ntz")


def period_start(date: Column | str, period: str) -> Column:
    """First day of the week (Monday), month or quarter holding ``date``."""
    c = F.col(date) if isinstance(date, str) else date
    unit = {"week": "week", "month": "month", "quarter": "quarter"}[period]
    return F.trunc(c, unit)


def resolve_bound(text: Column, as_of: Column) -> Column:
    """Resolve a window bound written as ``yyyy-MM-dd``, ``today``,
    ``N days ago`` or ``N weeks ago`` against the run date ``as_of``.

    Unrecognised text resolves to null.
    """
    t = F.lower(F.trim(text))
    n = F.regexp_extract(t, r"^(\d+)\s+(day|days|week|weeks)\s+ago$", 1)
    unit = F.regexp_extract(t, r"^(\d+)\s+(day|days|week|weeks)\s+ago$", 2)
    count = F.when(n != "", n.cast("int"))
    return (F.when(t == "today", as_of)
            .when(count.isNotNull() & unit.startswith("week"),
                  F.date_sub(as_of, count * 7))
            .when(count.isNotNull(), F.date_sub(as_of, count))
            .otherwise(iso_date(t)))


def calendar_days(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; empty when
    ``start`` is after ``end`` or either is null."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>"))


def calendar_dimension(ranges, start: str = "start", end: str = "end"):
    """One row per day of each inclusive range in ``ranges`` (a DataFrame
    with ``start`` and ``end`` date columns, plus any keys), with the week
    (Monday), month and quarter it falls in.  A range whose start is after
    its end gives no rows."""
    days = calendar_days(F.col(start), F.col(end))
    keep = [c for c in ranges.columns if c not in (start, end)]
    return ranges.select(*keep, F.explode(days).alias("date")).select(
        *keep, "date", period_start("date", "week").alias("week"),
        period_start("date", "month").alias("month"),
        period_start("date", "quarter").alias("quarter"))
