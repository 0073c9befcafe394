"""Landed wearable payloads: heart zones, sleep logs and metric series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.functions.dates import iso_date, local_datetime
from pursefit.sources.tables import read_table

# Zones reported as columns, by their exact name in the payload.
HEART_ZONES = {"fat_burn": "Fat Burn", "cardio": "Cardio", "peak": "Peak"}

# Metric resources and the table each one feeds.
METRIC_RESOURCES = {
    "activities/distance": "distance",
    "body/weight": "weight",
    "body/fat": "fat",
    "body/bmi": "bmi",
}


def _zone_minutes(zones, name: str):
    """Minutes of the last zone called ``name``; null when absent."""
    return F.try_element_at(F.filter(zones, lambda z: z["name"] == name), F.lit(-1))["minutes"]


def normalize_heart_zones(payloads: DataFrame) -> DataFrame:
    """One row per day element: resting rate and minutes in three zones."""
    el = payloads.select("landed_seq", "owner_id",
                         F.posexplode("activities_heart").alias("position", "e"))
    zones = F.col("e.value.heartRateZones")
    return el.select(
        "landed_seq", F.col("position").cast("int").alias("position"), "owner_id",
        iso_date(F.col("e.dateTime")).alias("date"),
        *[_zone_minutes(zones, z).alias(c) for c, z in HEART_ZONES.items()],
        F.col("e.value.restingHeartRate").alias("resting_heart_rate"))


def normalize_sleep(payloads: DataFrame) -> DataFrame:
    """One typed row per sleep log."""
    el = payloads.select("landed_seq", "owner_id",
                         F.posexplode("sleep").alias("position", "s"))
    return el.select(
        "landed_seq", F.col("position").cast("int").alias("position"), "owner_id",
        iso_date(F.col("s.dateOfSleep")).alias("date"),
        local_datetime(F.col("s.startTime")).alias("start_time"),
        local_datetime(F.col("s.endTime")).alias("end_time"),
        F.col("s.efficiency").alias("efficiency"),
        F.col("s.minutesAsleep").alias("minutes_asleep"),
        F.col("s.awakeningsCount").alias("awakenings_count"))


def metric_value(text) -> F.Column:
    """Decimal text as a double; ``NaN``, empty or unparseable text is null."""
    v = F.trim(text).try_cast("double")
    return F.when(~F.isnan(v), v)


def metric_name(resource) -> F.Column:
    expr = None
    for res, name in METRIC_RESOURCES.items():
        expr = F.when(resource == res, F.lit(name)) if expr is None else \
            expr.when(resource == res, F.lit(name))
    return expr


def normalize_metric_series(payloads: DataFrame) -> DataFrame:
    """One typed row per daily value of a distance, weight, fat or BMI series."""
    el = payloads.select("landed_seq", "owner_id", "resource",
                         F.posexplode("series").alias("position", "v"))
    return el.select(
        "landed_seq", F.col("position").cast("int").alias("position"), "owner_id",
        metric_name(F.col("resource")).alias("metric"),
        iso_date(F.col("v.dateTime")).alias("date"),
        metric_value(F.col("v.value")).alias("value"))


def normalize_heart_zones_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_heart_zones(read_table(spark, base, "heart_payloads"))


def normalize_sleep_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_sleep(read_table(spark, base, "sleep_payloads"))


def normalize_metric_series_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_metric_series(read_table(spark, base, "metric_payloads"))
