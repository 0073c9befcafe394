"""Incremental ingest of landed payloads into stored tables.

Bank, shared-expense and activity increments are keyed by the source's id:
within an increment the first landing of an (owner, id) wins, and keys the
stored table already holds are dropped, so the stored row always wins and a
replayed increment appends nothing.  Wearable series have no source id;
their rows are keyed by a content id, so an identical re-fetch collapses and
a changed one becomes a new row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pursefit import schemas
from pursefit.config import STARTS, HistoryStart
from pursefit.functions.dates import iso_date
from pursefit.functions.ids import content_id_of
from pursefit.operators.merge import first_per_key, new_keys_only
from pursefit.sources import bank as B
from pursefit.sources import shared as S
from pursefit.sources.activities import normalize_activities
from pursefit.sources.tables import conform_columns, read_table
from pursefit.sources.wearables import (
    normalize_heart_zones, normalize_metric_series, normalize_sleep,
)

HEART_CONTENT = ["owner_id", "date", "fat_burn", "cardio", "peak", "resting_heart_rate"]
SLEEP_CONTENT = ["owner_id", "date", "start_time", "end_time", "efficiency",
                 "minutes_asleep", "awakenings_count"]
METRIC_CONTENT = ["owner_id", "date", "value"]


# --------------------------------------------------------- keyed sources
@dataclass(frozen=True)
class Source:
    """How landed payloads of one source become rows of its stored table.

    ``rows`` gives every landed item with its key, ``order`` tells which
    landing of a key came first (nothing where items of one key are equal),
    and ``finish`` gives the stored columns.  Work that only stored rows need,
    such as categorising, is in ``finish``, which runs after known keys are
    dropped.
    """

    keys: list[str]
    rows: Callable[[DataFrame], DataFrame]
    order: list[str] = field(default_factory=list)
    finish: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)

    def first_of(self, rows: DataFrame, times: str | None = None) -> DataFrame:
        """The first landing of each key among ``rows``; ``times`` names a count of all its rows."""
        return first_per_key(rows, self.keys, self.order, times)

    def increment(self, landed: DataFrame, stored: DataFrame) -> DataFrame:
        """Rows to append: first landings whose key is not stored yet."""
        return self.finish(new_keys_only(self.first_of(self.rows(landed)), stored, self.keys))


def bank_source(rules: DataFrame, storable_only: bool = False) -> Source:
    """Landed bank elements, keyed by owner and transaction id.

    With ``storable_only`` elements that fail a check are passed over, so a
    later sound copy of the same transaction is taken instead.
    """
    def elements(pages: DataFrame) -> DataFrame:
        found = B.explode_elements(pages).withColumn("id", F.col("t.transaction_id"))
        return found.where(B.is_storable()) if storable_only else found

    return Source(
        ["owner_id", "id"], elements, ["landed_seq", "position"],
        lambda rows: conform_columns(B.typed_elements(rows.drop("id"), rules),
                                     schemas.BANK_COLUMNS, schemas.BANK_TXNS))


def shared_source(groups: DataFrame, rules: DataFrame) -> Source:
    """Live landed expenses, keyed by owner and expense id."""
    return Source(
        ["owner_id", "id"], S.live_expenses, ["landed_seq"],
        lambda rows: conform_columns(S.normalize_shared_expenses(rows, groups, rules),
                                     schemas.SHARED_COLUMNS, schemas.SHARED_EXPENSES))


def activity_source() -> Source:
    return Source(
        ["owner_id", "id"], lambda payloads: payloads, ["landed_seq"],
        lambda rows: conform_columns(normalize_activities(rows), schemas.ACTIVITY_COLUMNS,
                                     schemas.ACTIVITIES))


# ------------------------------------------------------- content-id loads
def _dated(rows: DataFrame, dates: Column | None) -> DataFrame:
    return rows if dates is None else rows.where(dates)


def _keyed(rows: DataFrame, content: list[str], schema: StructType) -> DataFrame:
    return rows.withColumn("id", content_id_of(rows, content)).select(*schema.names)


def landed_hearts(payloads: DataFrame, dates: Column | None = None) -> DataFrame:
    """Every landed daily heart row with its content id.

    ``dates`` limits the rows before they are keyed; the date is part of the
    content, so the rest get the same ids.
    """
    return _keyed(_dated(normalize_heart_zones(payloads), dates), HEART_CONTENT, schemas.HEARTS)


def landed_sleeps(payloads: DataFrame, dates: Column | None = None) -> DataFrame:
    return _keyed(_dated(normalize_sleep(payloads), dates), SLEEP_CONTENT, schemas.SLEEPS)


def landed_metrics(payloads: DataFrame, dates: Column | None = None) -> DataFrame:
    rows = _dated(normalize_metric_series(payloads), dates).where(F.col("metric").isNotNull())
    return _keyed(rows, METRIC_CONTENT, schemas.BODY_METRICS)


# Landed wearable tables, their stored schema, and how rows get there.
WEARABLES = {
    "heart_payloads": (schemas.HEARTS, Source(["owner_id", "id"], landed_hearts)),
    "sleep_payloads": (schemas.SLEEPS, Source(["owner_id", "id"], landed_sleeps)),
    "metric_payloads": (schemas.BODY_METRICS, Source(["owner_id", "metric", "id"], landed_metrics)),
}


def heart_rows(payloads: DataFrame, dates: Column | None = None) -> DataFrame:
    """Daily heart rows keyed by content id, identical landings collapsed."""
    return landed_hearts(payloads, dates).dropDuplicates(["owner_id", "id"])


def sleep_rows(payloads: DataFrame, dates: Column | None = None) -> DataFrame:
    return landed_sleeps(payloads, dates).dropDuplicates(["owner_id", "id"])


def metric_rows(payloads: DataFrame, dates: Column | None = None) -> DataFrame:
    """Body-metric rows keyed by content id, separately per metric."""
    return landed_metrics(payloads, dates).dropDuplicates(["owner_id", "metric", "id"])


def sleep_content_ids(payloads: DataFrame) -> DataFrame:
    """Content id of every landed sleep log."""
    rows = normalize_sleep(payloads)
    return rows.select("landed_seq", "position", "owner_id",
                       content_id_of(rows, SLEEP_CONTENT).alias("id"))


# ----------------------------------------------------------- bookkeeping
def merge_stats(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per owner: elements fetched, rows stored, distinct ids over both, and
    the duplicates a merge drops."""
    fetched = B.explode_elements(pages).select(
        "owner_id", F.col("t.transaction_id").alias("id"), F.lit(True).alias("new"))
    kept = stored.select("owner_id", "id", F.lit(False).alias("new"))
    both = fetched.unionByName(kept)
    out = both.groupBy("owner_id").agg(
        F.count_if("new").alias("fetched"), F.count_if(~F.col("new")).alias("stored"),
        F.count_distinct("id").alias("total"))
    return out.select("owner_id", "fetched", "stored", "total",
                      (F.col("stored") + F.col("fetched") - F.col("total")).alias("dropped"))


def late_rows(increment: DataFrame, stored: DataFrame) -> DataFrame:
    """Increment rows dated before their account's stored high watermark."""
    marks = stored.groupBy("owner_id", "account").agg(F.max("date").alias("watermark"))
    return (increment.join(marks, ["owner_id", "account"])
            .where(F.col("date") < F.col("watermark"))
            .select("owner_id", "id", "account", "date", "watermark",
                    F.datediff("watermark", "date").alias("days_late")))


def resume_dates(late: DataFrame, stored: DataFrame, share: float = 0.95,
                 start: dt.date = STARTS.bank, accuracy: int = 10_000) -> DataFrame:
    """Per owner and account, the day a fetch must start from to catch ``share`` of late rows.

    How late rows arrive is summed up per account name over all owners by a
    mergeable quantile sketch, whose rank is off by one in ``accuracy`` at most.
    """
    lags = late.groupBy("account").agg(
        F.percentile_approx("days_late", share, accuracy).alias("lag_days"))
    return (stored.groupBy("owner_id", "account").agg(F.max("date").alias("latest_date"))
            .join(lags, "account", "left")
            .withColumn("lag_days", F.coalesce("lag_days", F.lit(0)))
            .select("owner_id", "account", "latest_date", "lag_days",
                    F.greatest(F.date_sub("latest_date", F.col("lag_days")), F.lit(start))
                    .alias("resume_from")))


def conflicting_ids(stored: DataFrame) -> DataFrame:
    """Stored (owner, id) pairs carrying more than one version of the row."""
    version = ["name", "date", "category", "merchant_name", "account", "amount"]
    per_version = stored.groupBy("owner_id", "id", *version).agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_version.groupBy("owner_id", "id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("copies"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
    return out.where(F.col("versions") >= 2).select(
        "owner_id", "id", "versions", F.col("copies").cast("long").alias("copies"),
        "min_amount", "max_amount")


def high_watermarks(bank: DataFrame, shared: DataFrame, activities: DataFrame,
                    starts: HistoryStart = STARTS) -> DataFrame:
    """Latest stored date per owner and source (bank per account) and the
    day the next fetch resumes from (that day itself, never before the
    configured start)."""
    def marks(df, table, start, account):
        return (df.groupBy("owner_id", *([account] if account else []))
                .agg(F.max("date").alias("latest_date"))
                .select("owner_id", F.lit(table).alias("source_table"),
                        (F.col(account) if account else F.lit(None).cast("string")).alias("account"),
                        "latest_date",
                        F.greatest("latest_date", F.lit(start)).alias("resume_from")))
    return (marks(bank, "bank_txns", starts.bank, "account")
            .unionByName(marks(shared, "shared_expenses", starts.shared, None))
            .unionByName(marks(activities, "activities", starts.activities, None)))


def landed_days(heart: DataFrame, sleep: DataFrame, metrics: DataFrame) -> DataFrame:
    """The owner, resource and date of every landed wearable entry."""
    h = heart.select("owner_id", F.lit("heart").alias("resource"),
                     F.explode("activities_heart.dateTime").alias("d"))
    s = sleep.select("owner_id", F.lit("sleep").alias("resource"),
                     F.explode("sleep.dateOfSleep").alias("d"))
    m = metrics.select("owner_id", "resource", F.explode("series.dateTime").alias("d"))
    return h.unionByName(s).unionByName(m).select("owner_id", "resource", iso_date("d").alias("d")) \
        .where("d is not null")


def request_windows(last: Column, as_of: dt.date, start: dt.date = STARTS.wearables,
                    days: int = 101) -> Column:
    """The next requests after the last landed day: adjacent inclusive windows
    of ``days`` days from that day (or ``start``, if later) to ``as_of``, the
    last one clipped; none if that day is past ``as_of``."""
    begin, end = F.greatest(last, F.lit(start)), F.lit(as_of)

    def window(k: Column) -> Column:
        first = F.date_add(begin, k * days)
        return F.struct(first.alias("window_start"),
                        F.least(F.date_add(first, days - 1), end).alias("window_end"))

    count = F.floor(F.datediff(end, begin) / days).cast("int")
    return F.when(begin <= end, F.transform(F.sequence(F.lit(0), count), window)).otherwise(
        F.array().cast("array<struct<window_start: date, window_end: date>>"))


def backfill_windows(heart: DataFrame, sleep: DataFrame, metrics: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """The next wearable requests per owner and resource."""
    last = landed_days(heart, sleep, metrics).groupBy("owner_id", "resource").agg(
        F.max("d").alias("last"))
    return last.select("owner_id", "resource", F.inline(request_windows(F.col("last"), as_of)))


# ------------------------------------------------------------------ jobs
def ingest_bank_pages(spark: SparkSession, base: str) -> DataFrame:
    """New bank rows to append from the landed pages."""
    return bank_source(read_table(spark, base, "category_rules")).increment(
        read_table(spark, base, "bank_pages"), read_table(spark, base, "bank_txns"))


def ingest_shared_expenses(spark: SparkSession, base: str) -> DataFrame:
    source = shared_source(read_table(spark, base, "expense_groups"),
                           read_table(spark, base, "category_rules"))
    return source.increment(read_table(spark, base, "expense_payloads"),
                            read_table(spark, base, "shared_expenses"))


def ingest_activities(spark: SparkSession, base: str) -> DataFrame:
    return activity_source().increment(read_table(spark, base, "activity_payloads"),
                                       read_table(spark, base, "activities"))


def ingest_heart_rates(spark: SparkSession, base: str) -> DataFrame:
    return heart_rows(read_table(spark, base, "heart_payloads"))


def ingest_sleeps(spark: SparkSession, base: str) -> DataFrame:
    return sleep_rows(read_table(spark, base, "sleep_payloads"))


def ingest_body_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metric_rows(read_table(spark, base, "metric_payloads"))


def content_id(spark: SparkSession, base: str) -> DataFrame:
    return sleep_content_ids(read_table(spark, base, "sleep_payloads"))


def merge_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return merge_stats(read_table(spark, base, "bank_pages"),
                       read_table(spark, base, "bank_txns"))


def late_bank_rows(spark: SparkSession, base: str) -> DataFrame:
    return late_rows(ingest_bank_pages(spark, base), read_table(spark, base, "bank_txns"))


def bank_resume_dates(spark: SparkSession, base: str) -> DataFrame:
    return resume_dates(late_bank_rows(spark, base), read_table(spark, base, "bank_txns"))


def conflicting_bank_ids(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_ids(read_table(spark, base, "bank_txns"))


def high_watermark(spark: SparkSession, base: str) -> DataFrame:
    return high_watermarks(read_table(spark, base, "bank_txns"),
                           read_table(spark, base, "shared_expenses"),
                           read_table(spark, base, "activities"))


def backfill_windows_job(spark: SparkSession, base: str,
                         as_of: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    return backfill_windows(read_table(spark, base, "heart_payloads"),
                            read_table(spark, base, "sleep_payloads"),
                            read_table(spark, base, "metric_payloads"), as_of)

