"""Deterministic content ids.

The id of a row is the first 15 hexadecimal digits of the MD5 digest of its
fields written as text and joined by ``_``, read as a non-negative integer
below 2**60.  Fields are written as integers in decimal, dates as
``yyyy-MM-dd``, date-times as ``yyyy-MM-dd HH:mm:ss``, doubles in their
shortest round-trip form with at least one fractional digit (``81.0``) and
nulls as ``\\N``.  The text depends only on the values, so ids agree across
runs, partitionings and engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, FloatType, IntegralType, TimestampNTZType,
    TimestampType,
)

NULL_TEXT = "\\N"


def double_text(c: Column) -> Column:
    """Shortest round-trip text of a double, written with a fixed point
    between 1e-4 and 1e16 and as ``1e-05`` / ``1.5e+16`` outside it."""
    # Spark writes an exponent from 1e7 up and below 1e-3 (``1.0E7``); those
    # texts are rebuilt from their mantissa digits and exponent.
    s = c.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_extract(s, pattern, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    digits = F.concat(lead, frac)
    ndig = F.length(digits)
    padded = F.concat(digits, F.lit("0" * 20))
    fixed_large = F.concat(
        sign, padded.substr(F.lit(1), exp + 1), F.lit("."),
        F.when(ndig > exp + 1, digits.substr(exp + 2, F.lit(400)))
        .otherwise(F.lit("0")))
    fixed_small = F.concat(sign, F.lit("0."),
                           F.lit("0000").substr(F.lit(1), -exp - 1), digits)
    mantissa = F.when(F.length(frac) > 0,
                      F.concat(lead, F.lit("."), frac)).otherwise(lead)
    exponent = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(sign, mantissa, F.lit("e"), exponent)
    converted = (F.when((exp >= 0) & (exp < 16), fixed_large)
                 .when((exp >= -4) & (exp < 0), fixed_small)
                 .otherwise(scientific))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("nan"))
            .when(c == float("inf"), F.lit("inf"))
            .when(c == float("-inf"), F.lit("-inf"))
            .when(s.contains("E"), converted)
            .otherwise(s))


def field_text(c: Column, dtype: DataType) -> Column:
    """A field written as the content-id text."""
    if isinstance(dtype, (DoubleType, FloatType)):
        t = double_text(c.cast("double"))
    elif isinstance(dtype, DateType):
        t = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (TimestampNTZType, TimestampType)):
        t = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, IntegralType):
        t = c.cast("string")
    else:
        t = c.cast("string")
    return F.coalesce(t, F.lit(NULL_TEXT))


def content_text(cols: Sequence[tuple[Column, DataType]]) -> Column:
    return F.concat_ws("_", *[field_text(c, t) for c, t in cols])


def content_id(cols: Sequence[tuple[Column, DataType]]) -> Column:
    """60-bit id from the MD5 digest of the fields' text."""
    digest = F.md5(F.encode(content_text(cols), "UTF-8"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def content_id_of(df, names: Sequence[str]) -> Column:
    """:func:`content_id` over columns of ``df`` given by name, in order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return content_id([(F.col(n), types[n]) for n in names])
