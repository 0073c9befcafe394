"""Display text of metrics, as the review tiles show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number with comma thousands separators, rounded half to even."""
    return F.format_number(c, 0)


def dollars(c: Column) -> Column:
    """``$`` followed by :func:`thousands`; a negative amount reads ``$-12``."""
    return F.concat(F.lit("$"), thousands(c))


def one_decimal(c: Column) -> Column:
    """One decimal place, rounded half to even, without separators."""
    return F.regexp_replace(F.format_number(c, 1), ",", "")
