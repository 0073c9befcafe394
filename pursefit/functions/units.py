"""Unit conversions of activity and sleep measures."""

from __future__ import annotations

from pyspark.sql import Column

FEET_PER_METRE = 3.280839895
MPH_PER_METRE_PER_SECOND = 2.2369362921


def metres_to_feet(c: Column) -> Column:
    return c * FEET_PER_METRE


def mps_to_mph(c: Column) -> Column:
    return c * MPH_PER_METRE_PER_SECOND


def minutes_to_hours(c: Column) -> Column:
    return c / 60.0
