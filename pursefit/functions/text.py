"""Text expressions: snake and title case, prefix tests, name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(c: Column) -> Column:
    """``BackcountrySki`` to ``backcountry_ski``.

    An underscore goes between an upper-case run and a following capital and
    lower-case pair, and between a lower-case letter or digit and a following
    capital; hyphens become underscores; the result is lower-cased.
    """
    step1 = F.regexp_replace(c, r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    step2 = F.regexp_replace(step1, r"([a-z\d])([A-Z])", "$1_$2")
    return F.lower(F.regexp_replace(step2, "-", "_"))


def title_case(c: Column) -> Column:
    """``resting_heart_rate`` to ``Resting Heart Rate``."""
    return F.initcap(F.translate(snake_case(c), "_", " "))


def starts_with_folded(c: Column, prefix: str) -> Column:
    """Whether the first ``len(prefix)`` characters, lower-cased, equal ``prefix``."""
    return F.lower(F.substring(c, 1, len(prefix))) == F.lit(prefix.lower())


def normalized_name(c: Column) -> Column:
    """Payee text folded for matching: lower case, store numbers and
    punctuation removed, runs of spaces collapsed."""
    t = F.lower(F.trim(c))
    t = F.regexp_replace(t, r"^pending\s+", "")
    t = F.regexp_replace(t, r"\s*#\s*\d+\s*$", "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    return F.trim(t)
