"""The review metrics: ski season, trailing spend and latest vitals per owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.config import RECONCILE, SEASON, WINDOW, ReconcileParams, ReviewWindow, SkiSeason
from pursefit.functions.formatting import dollars, one_decimal, thousands
from pursefit.plans import fitness
from pursefit.plans.ledger import build_ledger, delta, trailing_sums
from pursefit.sources.tables import read_table

SKI = ["ski_days", "tour_days", "max_speed", "elevation", "elevation_per_alpine"]
SPEND = ["week_restaurants", "quarter_restaurants", "week_variable", "quarter_variable"]
VITALS = ["latest_resting_heart_rate", "latest_sleep_hours", "latest_weight", "latest_bmi"]


def _nulls(names: list[str], types: dict[str, str]) -> list[Column]:
    return [F.lit(None).cast(types[n]).alias(n) for n in names]


TYPES = {**{n: "bigint" for n in ("ski_days", "tour_days")},
         **{n: "double" for n in ("max_speed", "elevation", "elevation_per_alpine")},
         **{n: "decimal(18,2)" for n in SPEND},
         **{n: "double" for n in VITALS}}


def summarize(ski: DataFrame, led: DataFrame, vit: DataFrame,
              as_of) -> DataFrame:
    """One row per owner with the review metrics.

    Each source is aggregated per owner on its own, then the three partial
    rows are unioned and folded by owner, which costs one small shuffle
    instead of a chain of full outer joins.
    """
    alpine = F.col("type") == "alpine_ski"
    ski_agg = ski.groupBy("owner_id").agg(
        F.count_distinct("date").alias("ski_days"),
        F.count_distinct(F.when(F.col("type") == "backcountry_ski", F.col("date"))).alias("tour_days"),
        F.max("max_speed").alias("max_speed"),
        F.coalesce(F.sum("total_elevation_gain"), F.lit(0.0)).alias("elevation"),
        F.try_divide(F.coalesce(F.sum(F.when(alpine, F.col("total_elevation_gain"))), F.lit(0.0)),
                     F.count(F.when(alpine, F.col("id")))).cast("double")
        .alias("elevation_per_alpine"))
    ski_part = ski_agg.select("owner_id", *SKI, *_nulls(SPEND + VITALS, TYPES))
    spend = led.groupBy("owner_id").agg(
        *trailing_sums(led, as_of, F.col("category") == "restaurants", "restaurants"),
        *trailing_sums(led, as_of, F.col("is_variable"), "variable"))
    spend_part = spend.select("owner_id", *_nulls(SKI, TYPES), *SPEND, *_nulls(VITALS, TYPES))
    latest = fitness.latest_readings(vit)
    vit_agg = latest.groupBy("owner_id").agg(*[
        F.max(F.when(F.col("type") == t, F.col("value"))).alias(f"latest_{t}")
        for t in fitness.VITAL_TYPES])
    owners_v = vit.select("owner_id").distinct()
    vit_part = (owners_v.join(vit_agg, "owner_id", "left")
                .select("owner_id", *_nulls(SKI + SPEND, TYPES), *VITALS))
    parts = ski_part.unionByName(spend_part).unionByName(vit_part)
    folded = parts.groupBy("owner_id").agg(*[F.max(c).alias(c) for c in SKI + SPEND + VITALS])
    zero = F.lit(0).cast("decimal(18,2)")
    return folded.select(
        "owner_id", "ski_days", "tour_days", "max_speed",
        F.coalesce("elevation", F.lit(0.0)).alias("elevation"), "elevation_per_alpine",
        F.coalesce("week_restaurants", zero).alias("week_restaurants"),
        F.coalesce("quarter_restaurants", zero).alias("quarter_restaurants"),
        F.lit(0.0).alias("restaurant_delta"),
        F.coalesce("week_variable", zero).alias("week_variable"),
        F.coalesce("quarter_variable", zero).alias("quarter_variable"),
        F.lit(0.0).alias("variable_delta"), *VITALS,
    ).withColumn("restaurant_delta", delta("week_restaurants", "quarter_restaurants")) \
     .withColumn("variable_delta", delta("week_variable", "quarter_variable"))


def review_summary(spark: SparkSession, base: str, window: ReviewWindow = WINDOW,
                   season: SkiSeason = SEASON, p: ReconcileParams = RECONCILE) -> DataFrame:
    ski = fitness.ski_log(spark, base, season)
    led = build_ledger(read_table(spark, base, "bank_txns"),
                       read_table(spark, base, "shared_expenses"),
                       window.start, window.as_of, p)
    # Only latest readings are used, which copies of a landing cannot change.
    vit = fitness.in_window(fitness.landed_readings(spark, base), window)
    return summarize(ski, led, vit, window.as_of)


# Tile labels and the metric each shows, in display order.
TILES = [
    ("Tour Days", "tour_days", None, "count"),
    ("Max Speed", "max_speed", None, "count"),
    ("Ski Days", "ski_days", None, "count"),
    ("Elevation", "elevation", None, "count"),
    ("Elevation / Alpine", "elevation_per_alpine", None, "count"),
    ("Weekly Restaurant Spend", "week_restaurants", "restaurant_delta", "money"),
    ("Weekly Variable Spend", "week_variable", "variable_delta", "money"),
    ("Resting Heart Rate", "latest_resting_heart_rate", None, "reading"),
    ("Sleep Hours", "latest_sleep_hours", None, "reading"),
    ("Weight", "latest_weight", None, "reading"),
    ("Bmi", "latest_bmi", None, "reading"),
]


def tiles(summary: DataFrame) -> DataFrame:
    """The metrics as labelled display text, eleven rows per owner."""
    def text(col: str, style: str) -> Column:
        c = F.col(col)
        if style == "money":
            return dollars(c)
        if style == "reading":
            return one_decimal(c)
        return thousands(c)
    items = [F.struct(F.lit(label).alias("label"), text(col, style).alias("value"),
                      (thousands(F.col(d)) if d else F.lit(None).cast("string")).alias("delta"))
             for label, col, d, style in TILES]
    return summary.select("owner_id", F.inline(F.array(*items)))


def review_tiles(spark: SparkSession, base: str, window: ReviewWindow = WINDOW) -> DataFrame:
    return tiles(review_summary(spark, base, window))
