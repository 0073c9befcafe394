"""Ski season, vitals and training summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pursefit.config import SEASON, WINDOW, ReviewWindow, SkiSeason
from pursefit.functions.dates import period_start
from pursefit.functions.text import snake_case
from pursefit.functions.units import metres_to_feet, minutes_to_hours, mps_to_mph
from pursefit.operators.merge import last_per_key
from pursefit.plans.ingest import heart_rows, metric_rows, sleep_rows
from pursefit.sources.tables import read_table
from pursefit.sources.wearables import (
    normalize_heart_zones, normalize_metric_series, normalize_sleep,
)

VITAL_TYPES = ["resting_heart_rate", "sleep_hours", "weight", "bmi"]


# ---------------------------------------------------------------- skiing
def build_ski_log(activities: DataFrame, season: SkiSeason = SEASON) -> DataFrame:
    """Snow-sport activities of the season, gain in feet and speed in mph."""
    typed = activities.withColumn("_type", snake_case(F.col("type")))
    return (typed.where(F.col("date").between(F.lit(season.start), F.lit(season.end))
                        & F.col("_type").isin(*season.snow_types))
            .select("owner_id", "id", "date", F.col("_type").alias("type"),
                    metres_to_feet(F.col("total_elevation_gain")).alias("total_elevation_gain"),
                    mps_to_mph(F.col("max_speed")).alias("max_speed")))


def ski_log(spark: SparkSession, base: str, season: SkiSeason = SEASON) -> DataFrame:
    return build_ski_log(read_table(spark, base, "activities"), season)


def build_ski_season_daily(log: DataFrame) -> DataFrame:
    """Per ski day: elevation, top speed and the season's running elevation.

    The running sum is partitioned by owner over rows already reduced to one
    per day, so its partitions are bounded by the days of a season.
    """
    daily = log.groupBy("owner_id", "date").agg(
        F.sum(F.coalesce("total_elevation_gain", F.lit(0.0))).alias("elevation"),
        F.max("max_speed").alias("max_speed"))
    w = (Window.partitionBy("owner_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("season_elevation", F.sum("elevation").over(w).cast("long"))


def ski_season_daily(spark: SparkSession, base: str, season: SkiSeason = SEASON) -> DataFrame:
    return build_ski_season_daily(ski_log(spark, base, season))


# ---------------------------------------------------------------- vitals
def all_vitals(heart: DataFrame, sleep: DataFrame, metrics: DataFrame) -> DataFrame:
    """Long readings ``(owner_id, date, type, value)`` of every stored row."""
    hr = heart.select("owner_id", "date", F.lit("resting_heart_rate").alias("type"),
                      F.col("resting_heart_rate").alias("value"))
    sl = sleep.select("owner_id", "date", F.lit("sleep_hours").alias("type"),
                      minutes_to_hours(F.col("minutes_asleep")).alias("value"))
    body = metrics.where(F.col("metric").isin("weight", "bmi")).select(
        "owner_id", "date", F.col("metric").alias("type"), "value")
    return hr.unionByName(sl).unionByName(body)


def landed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of every landed payload element, identical landings not yet
    collapsed.  Enough wherever copies cannot change the answer (latest
    values), and it saves the content-id shuffle."""
    return all_vitals(normalize_heart_zones(read_table(spark, base, "heart_payloads")),
                      normalize_sleep(read_table(spark, base, "sleep_payloads")),
                      normalize_metric_series(read_table(spark, base, "metric_payloads")))


def window_dates(window: ReviewWindow) -> Column:
    return F.col("date").between(F.lit(window.start), F.lit(window.as_of))


def in_window(df: DataFrame, window: ReviewWindow) -> DataFrame:
    return df.where(window_dates(window)).select("owner_id", "date", "type", "value")


def vitals(spark: SparkSession, base: str, window: ReviewWindow = WINDOW) -> DataFrame:
    """Readings of the trailing window from the stored (content-id keyed)
    rows: an entry landed twice counts once, a changed re-fetch again.
    Null values and same-day repeats are kept.  Only rows of the window are
    keyed and compared."""
    dates = window_dates(window)
    return all_vitals(heart_rows(read_table(spark, base, "heart_payloads"), dates),
                      sleep_rows(read_table(spark, base, "sleep_payloads"), dates),
                      metric_rows(read_table(spark, base, "metric_payloads"), dates))


def pivot_vitals(long: DataFrame) -> DataFrame:
    """One row per owner and date, each type's mean; all four columns."""
    return (long.where(F.col("value").isNotNull())
            .groupBy("owner_id", "date").pivot("type", VITAL_TYPES).avg("value")
            .select("owner_id", "date", *[F.col(t).cast("double") for t in VITAL_TYPES]))


def vitals_wide(spark: SparkSession, base: str, window: ReviewWindow = WINDOW) -> DataFrame:
    return pivot_vitals(vitals(spark, base, window))


def latest_readings(long: DataFrame) -> DataFrame:
    """Latest non-null reading per owner and type; the greatest on ties."""
    best = F.max(F.struct("date", "value"))
    return (long.where(F.col("value").isNotNull()).groupBy("owner_id", "type")
            .agg(best.alias("_b"))
            .select("owner_id", "type", F.col("_b.date").alias("date"),
                    F.col("_b.value").alias("value")))


def latest_vitals(spark: SparkSession, base: str, window: ReviewWindow = WINDOW) -> DataFrame:
    """Latest non-null reading of each type in the window, per owner."""
    return latest_readings(in_window(landed_readings(spark, base), window))


# -------------------------------------------------------------- training
def activity_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Training volume per owner, month and type; exact repeats once."""
    acts = read_table(spark, base, "activities").distinct()
    return (acts.groupBy("owner_id", period_start("date", "month").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.sum(F.col("distance") / 1000.0).alias("distance_km"),
                 F.sum(F.col("moving_time") / 3600.0).alias("moving_hours"),
                 F.coalesce(F.sum("total_elevation_gain"), F.lit(0.0)).alias("elevation_m"),
                 F.max("max_speed").alias("max_speed")))


def sleep_nightly(spark: SparkSession, base: str) -> DataFrame:
    """Nightly totals over distinct sleep logs, naps included."""
    logs = sleep_rows(read_table(spark, base, "sleep_payloads"))
    in_bed = F.expr("timestampdiff(MICROSECOND, start_time, end_time)") / 60e6
    return (logs.groupBy("owner_id", "date")
            .agg(F.count(F.lit(1)).alias("logs"),
                 F.sum("minutes_asleep").alias("minutes_asleep"),
                 F.sum(in_bed).alias("in_bed_minutes"),
                 F.min("start_time").alias("first_start"),
                 F.max("end_time").alias("last_end"))
            .select("owner_id", "date", "logs", "minutes_asleep",
                    (F.col("minutes_asleep") / 60.0).alias("hours_asleep"),
                    "in_bed_minutes", "first_start", "last_end"))


def heart_zone_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly zone minutes and mean resting rate, newest fetch of each day."""
    days = last_per_key(normalize_heart_zones(read_table(spark, base, "heart_payloads")),
                        ["owner_id", "date"], ["landed_seq", "position"])
    return (days.groupBy("owner_id", period_start("date", "week").alias("week"))
            .agg(F.count(F.lit(1)).alias("days"),
                 *[F.coalesce(F.sum(z), F.lit(0.0)).alias(z) for z in ("fat_burn", "cardio", "peak")],
                 F.avg("resting_heart_rate").alias("resting_heart_rate")))


def body_metrics_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily distance, weight, fat and BMI; the newest fetch of a day wins."""
    rows = normalize_metric_series(read_table(spark, base, "metric_payloads")).where(
        F.col("metric").isNotNull() & F.col("date").isNotNull())
    newest = last_per_key(rows, ["owner_id", "metric", "date"], ["landed_seq", "position"])
    metrics = ["distance", "weight", "fat", "bmi"]
    return (newest.groupBy("owner_id", "date").pivot("metric", metrics).agg(F.max("value"))
            .select("owner_id", "date", *[F.col(m).cast("double") for m in metrics]))
