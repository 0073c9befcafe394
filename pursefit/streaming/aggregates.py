"""Continuously maintained aggregates: latest vitals and daily spend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType,
)

from pursefit import schemas
from pursefit.functions.units import minutes_to_hours
from pursefit.plans.ingest import Source, landed_days, request_windows
from pursefit.session import run_folder
from pursefit.sources.bank import explode_elements
from pursefit.sources.tables import table_path
from pursefit.sources.wearables import (
    normalize_heart_zones, normalize_metric_series, normalize_sleep,
)
from pursefit.streaming.ingest import each_new_row, landed_stream
from pursefit.streaming.storage import compact, read_current, write_batch

# Batches between snapshots of a change log.
COMPACT_EVERY = 8

LATEST = StructType([
    StructField("owner_id", LongType()), StructField("type", StringType()),
    StructField("date", DateType()), StructField("value", DoubleType()),
])

DAILY = StructType([
    StructField("owner_id", LongType()), StructField("account", StringType()),
    StructField("date", DateType()), StructField("outflow", schemas.MONEY),
    StructField("inflow", schemas.MONEY), StructField("transactions", LongType()),
])


def readings(heart: DataFrame, sleep: DataFrame, metrics: DataFrame) -> DataFrame:
    """Non-null vital readings of landed payloads (streaming or not)."""
    h = normalize_heart_zones(heart).select(
        "owner_id", F.lit("resting_heart_rate").alias("type"), "date",
        F.col("resting_heart_rate").alias("value"))
    s = normalize_sleep(sleep).select(
        "owner_id", F.lit("sleep_hours").alias("type"), "date",
        minutes_to_hours(F.col("minutes_asleep")).alias("value"))
    m = normalize_metric_series(metrics).where(F.col("metric").isin("weight", "bmi")).select(
        "owner_id", F.col("metric").alias("type"), "date", "value")
    return h.unionByName(s).unionByName(m).where(
        F.col("value").isNotNull() & F.col("date").isNotNull())


def stream_latest_vitals(spark: SparkSession, base: str, work: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Latest reading per owner and vital type, kept by a streaming
    aggregation whose state lives in the checkpoint.  Each micro-batch
    writes the keys it updated to a change log; the current table is the
    newest change per key."""
    work = work or run_folder(spark, "stream-latest-vitals")
    streams = {name: landed_stream(spark, table_path(base, name), schemas.ALL_TABLES[name],
                                   files_per_batch)
               for name in ("heart_payloads", "sleep_payloads", "metric_payloads")}
    latest = (readings(streams["heart_payloads"], streams["sleep_payloads"],
                       streams["metric_payloads"])
              .groupBy("owner_id", "type").agg(F.max(F.struct("date", "value")).alias("_b"))
              .select("owner_id", "type", F.col("_b.date").alias("date"),
                      F.col("_b.value").alias("value")))
    changes, snaps = f"{work}/changes", f"{work}/snapshots"
    keys = ["owner_id", "type"]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(spark, changes, LATEST, keys, snaps)
    query = (latest.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, changes, LATEST, keys, snaps)


def daily_totals(elements: DataFrame) -> DataFrame:
    amt = F.col("amount")
    return (elements.groupBy("owner_id", "account", "date")
            .agg(F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("outflow"),
                 F.coalesce(-F.sum(F.when(amt < 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("inflow"),
                 F.count(F.lit(1)).alias("transactions")))


def stream_daily_spend(spark: SparkSession, base: str, work: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Daily money in and out per owner and account from landed bank pages.

    Each (owner, id) counts once, by its first landing.  A batch's daily
    deltas are added to the running totals of the days it touches, and the
    updated totals are written to a change log whose newest row per day is
    the current table.
    """
    work = work or run_folder(spark, "stream-daily-spend")
    changes, snaps = f"{work}/changes", f"{work}/snapshots"
    keys = ["owner_id", "account", "date"]

    def elements(pages: DataFrame) -> DataFrame:
        return explode_elements(pages).select(
            "owner_id", F.col("t.transaction_id").alias("id"), "landed_seq", "position",
            "account", F.try_to_date(F.col("t.date"), "yyyy-MM-dd").alias("date"),
            F.col("t.amount").alias("amount"))

    def step(new: DataFrame, batch_id: int) -> None:
        delta = daily_totals(new.where(F.col("date").isNotNull())).persist()
        # Totals as of the previous batch, for the days this batch touches.
        earlier = read_current(spark, changes, DAILY, keys, snaps, upto=batch_id - 1)
        touched = earlier.join(delta.select(*keys), keys, "left_semi")
        updated = (touched.unionByName(delta).groupBy(*keys)
                   .agg(F.sum("outflow").cast("decimal(18,2)").alias("outflow"),
                        F.sum("inflow").cast("decimal(18,2)").alias("inflow"),
                        F.sum("transactions").cast("long").alias("transactions")))
        write_batch(updated, changes, batch_id)
        delta.unpersist()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(spark, changes, DAILY, keys, snaps)

    stream = landed_stream(spark, table_path(base, "bank_pages"), schemas.BANK_PAGES,
                           files_per_batch)
    each_new_row(stream, Source(["owner_id", "id"], elements, ["landed_seq", "position"]),
                 f"{work}/checkpoint", step)
    return read_current(spark, changes, DAILY, keys, snaps)


PLAN = StructType([
    StructField("owner_id", LongType()), StructField("resource", StringType()),
    StructField("windows", ArrayType(StructType([
        StructField("window_start", DateType()), StructField("window_end", DateType())]))),
])


def stream_backfill_plan(spark: SparkSession, base: str, work: str | None = None,
                         files_per_batch: int | None = None,
                         as_of: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """The next wearable requests per owner and resource, kept up as payloads land.

    A streaming aggregation holds the last landed day.  Where it moves on, the
    owner's whole plan for the resource is one new row of the change log and
    so replaces the old plan.
    """
    work = work or run_folder(spark, "stream-backfill-plan")
    days = landed_days(*[landed_stream(spark, table_path(base, name), schemas.ALL_TABLES[name],
                                       files_per_batch)
                         for name in ("heart_payloads", "sleep_payloads", "metric_payloads")])
    last = days.groupBy("owner_id", "resource").agg(F.max("d").alias("last"))
    changes, snaps = f"{work}/changes", f"{work}/snapshots"
    keys = ["owner_id", "resource"]

    def write(batch: DataFrame, batch_id: int) -> None:
        plans = batch.select(*keys, request_windows(F.col("last"), as_of).alias("windows"))
        write_batch(plans, changes, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(spark, changes, PLAN, keys, snaps)

    query = (last.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, changes, PLAN, keys, snaps).select(*keys, F.inline("windows"))
