"""Daily measures of all sources side by side, and how they move together."""

from __future__ import annotations

import datetime as dt
import functools
import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.config import SEASON, SkiSeason
from pursefit.functions.text import title_case
from pursefit.operators.merge import last_per_key
from pursefit.plans import fitness
from pursefit.plans.ledger import build_ledger
from pursefit.sources.tables import read_table
from pursefit.sources.wearables import normalize_heart_zones

BANK_DAYS = dt.date(2022, 3, 16), dt.date(2023, 7, 5)
ZERO_WHEN_NONE = {"spend": "decimal(18,2)", "variable_spend": "decimal(18,2)",
                  "activities": "long", "moving_minutes": "double", "elevation_m": "double"}
NULL_WHEN_NONE = ["sleep_hours", "resting_heart_rate", "distance", "weight", "fat", "bmi"]
HABITS = ["variable_spend", "moving_minutes", "sleep_hours", "resting_heart_rate", "weight"]


def daily_life_log(spark: SparkSession, base: str) -> DataFrame:
    """One row per owner and day with spending, sport, sleep and body readings.

    Each source is summed per day on its own and the days are then laid over
    each other, so no source can multiply another, and one shuffle serves all.
    """
    led = build_ledger(read_table(spark, base, "bank_txns"),
                       read_table(spark, base, "shared_expenses"), *BANK_DAYS)
    sport = read_table(spark, base, "activities").distinct()
    heart = last_per_key(normalize_heart_zones(read_table(spark, base, "heart_payloads")),
                         ["owner_id", "date"], ["landed_seq", "position"])
    day = ["owner_id", "date"]
    sources = [
        led.groupBy(*day).agg(
            F.sum("amount").alias("spend"),
            F.sum(F.when(F.col("is_variable"), F.col("amount"))).alias("variable_spend")),
        sport.groupBy(*day).agg(
            F.count("*").alias("activities"),
            F.sum(F.col("moving_time") / 60.0).alias("moving_minutes"),
            F.sum("total_elevation_gain").alias("elevation_m")),
        fitness.sleep_nightly(spark, base).select(*day, F.col("hours_asleep").alias("sleep_hours")),
        heart.select(*day, "resting_heart_rate"),
        fitness.body_metrics_daily(spark, base)]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return rows.where("date is not null").groupBy(*day).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast(t).alias(c) for c, t in ZERO_WHEN_NONE.items()],
        *[F.max(c).alias(c) for c in NULL_WHEN_NONE])


def habit_correlations(spark: SparkSession, base: str) -> DataFrame:
    """The Pearson correlation of every two daily measures of an owner.

    Days count where both are known.  A measure that never changes has none.
    """
    days = daily_life_log(spark, base).where(F.col("date").between(*map(F.lit, BANK_DAYS)))
    pairs = [F.struct(title_case(F.lit(a)).alias("measure_a"), title_case(F.lit(b)).alias("measure_b"),
                      F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
             for a, b in itertools.combinations(sorted(HABITS), 2)]
    moves = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    known = days.select("owner_id", F.inline(F.array(*pairs))).where(
        "a is not null and b is not null")
    return (known.groupBy("owner_id", "measure_a", "measure_b")
            .agg(F.count("*").alias("days"),
                 F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
                 .alias("correlation"))
            .where("days >= 2"))


def ski_trips(days: DataFrame, rest_days: int = 1) -> DataFrame:
    """Ski days joined to trips; at most ``rest_days`` days lie between two of a trip."""
    by_day = Window.partitionBy("owner_id").orderBy("date")
    opens = F.datediff("date", F.lag("date").over(by_day)) > rest_days + 1
    return (days.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
            .withColumn("trip", F.sum("opens").over(by_day))
            .groupBy("owner_id", "trip").agg(
                F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                F.count("*").alias("ski_days"), F.sum("elevation").alias("elevation"),
                F.max("max_speed").alias("max_speed")).drop("trip"))


def ski_trip_costs(spark: SparkSession, base: str, season: SkiSeason = SEASON) -> DataFrame:
    """What each ski trip gave, and the variable spending on its days.

    Spending is summed per day first and met by the few days of each trip, so
    the ledger is neither multiplied nor searched for date ranges.
    """
    trips = ski_trips(fitness.ski_season_daily(spark, base, season))
    led = build_ledger(read_table(spark, base, "bank_txns"),
                       read_table(spark, base, "shared_expenses"), season.start, season.end)
    daily = led.where("is_variable").groupBy("owner_id", "date").agg(F.sum("amount").alias("spend"))
    spent = (trips.select("owner_id", "first_day",
                          F.explode(F.sequence("first_day", "last_day")).alias("date"))
             .join(daily, ["owner_id", "date"])
             .groupBy("owner_id", "first_day").agg(F.sum("spend").alias("spend")))
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(18,2)")
    return (trips.join(spent, ["owner_id", "first_day"], "left").withColumn("spend", spend)
            .withColumn("spend_per_ski_day", F.col("spend").cast("double") / F.col("ski_days")))
