"""Landed sport activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pursefit.functions.dates import local_date, utc_instant
from pursefit.sources.tables import read_table

MEASURES = ["distance", "moving_time", "elapsed_time", "total_elevation_gain",
            "elev_high", "elev_low", "average_speed", "max_speed"]


def normalize_activities(payloads: DataFrame) -> DataFrame:
    """Typed activities.  ``date`` is the day written in the local start
    time, with no zone shift although the text ends in ``Z``; ``start_date``
    is the UTC instant."""
    return payloads.select(
        "landed_seq", "owner_id", "id", local_date("start_date_local").alias("date"),
        utc_instant("start_date").alias("start_date"), "name", "type", *MEASURES)


def normalize_activities_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_activities(read_table(spark, base, "activity_payloads"))
