"""The spending ledger, kept up from landed bank pages and shared expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, LongType, StringType, StructField, StructType,
)

from pursefit import schemas
from pursefit.config import RECONCILE, WINDOW, ReconcileParams, ReviewWindow
from pursefit.plans.ledger import build_ledger
from pursefit.session import run_folder
from pursefit.sources.tables import read_table
from pursefit.streaming.aggregates import COMPACT_EVERY
from pursefit.streaming.ingest import (
    BANK_OUT, SHARED_OUT, stream_ingest_bank, stream_ingest_shared_expenses,
)
from pursefit.streaming.storage import BATCH, compact, read_batches, read_current, write_batch

LEDGER = StructType([
    StructField("owner_id", LongType()), StructField("id", StringType()),
    StructField("name", StringType()), StructField("date", DateType()),
    StructField("category", StringType()), StructField("merchant_name", StringType()),
    StructField("account", StringType()), StructField("amount", schemas.MONEY),
    StructField("is_variable", BooleanType()), StructField("week", DateType()),
    StructField("month", DateType()),
])
DAY = ["owner_id", "date"]
# The ledger as an updatable table: all rows of an owner's day together.
DAYS = StructType([StructField("owner_id", LongType()), StructField("date", DateType()),
                   StructField("rows", ArrayType(LEDGER))])
# The last batch of either stream that a run of the ledger has taken in.
TAKEN_IN = StructType([StructField("bank", LongType()), StructField("shared", LongType())])


def touched_days(bank: DataFrame, shared: DataFrame, p: ReconcileParams = RECONCILE) -> DataFrame:
    """The days whose ledger rows can change through new bank rows and shared expenses.

    A bank row changes its own day.  An expense can match bank rows that are
    as many days apart from it as any rule allows.
    """
    lags = [p.settle_lag, p.inflow_lag, p.rent_lag, p.marketplace_lag, p.general_lag, (0, 0)]
    around = F.sequence(F.date_add("date", min(a for a, _ in lags)),
                        F.date_add("date", max(b for _, b in lags)))
    return (bank.select(*DAY).unionByName(
        shared.select("owner_id", F.explode(around).alias("date"))).distinct())


def renewed_days(bank: DataFrame, shared: DataFrame, days: DataFrame, window: ReviewWindow,
                 p: ReconcileParams = RECONCILE) -> DataFrame:
    """The ledger rows of ``days``, from no more of both tables than they depend on.

    A settled id removes all of its rows, so the bank rows are those that
    share an id with a row of these days.
    """
    ids = bank.join(days, DAY, "left_semi").select("owner_id", "id").distinct()
    rows = build_ledger(
        bank.join(ids, ["owner_id", "id"], "left_semi").select(*bank.columns),
        shared.join(days.select("owner_id").distinct(), "owner_id", "left_semi").select(*shared.columns),
        window.start, window.as_of, p)
    return rows.join(days, DAY, "left_semi").select(*rows.columns)


def stream_ledger(spark: SparkSession, base: str, work: str | None = None,
                  files_per_batch: int | None = None, window: ReviewWindow = WINDOW,
                  p: ReconcileParams = RECONCILE) -> DataFrame:
    """Take in all that has landed on both streams, then renew the ledger table.

    Each stream keeps its own progress and appends to its own stored table.
    The first run works the whole ledger out; later ones renew the days of
    those owners that new rows can change, and write nothing for the others.
    A run that stops before its end is repeated by the next.
    """
    work = work or run_folder(spark, "stream-ledger")
    stream_ingest_bank(spark, base, f"{work}/bank", files_per_batch)
    stream_ingest_shared_expenses(spark, base, f"{work}/shared", files_per_batch)
    new = {"bank": read_batches(spark, f"{work}/bank/appended", BANK_OUT),
           "shared": read_batches(spark, f"{work}/shared/appended", SHARED_OUT)}
    stored = {"bank": read_table(spark, base, "bank_txns"),
              "shared": read_table(spark, base, "shared_expenses")}
    bank, shared = (stored[s].select(*new[s].drop(BATCH).columns).unionByName(new[s].drop(BATCH))
                    for s in ("bank", "shared"))

    table = f"{work}/ledger-{window.start}-{window.as_of}"
    changes, snapshots, progress = f"{table}/changes", f"{table}/snapshots", f"{table}/progress"
    before = read_batches(spark, progress, TAKEN_IN).orderBy(F.desc(BATCH)).first()
    taken_in = {s: df.agg(F.max(BATCH)).first()[0] for s, df in new.items()}
    run = 0 if before is None else before[BATCH] + 1
    if before is None:
        rows = build_ledger(bank, shared, window.start, window.as_of, p)
        days = None
    else:
        later = [df.where(F.col(BATCH) > F.lit(-1 if before[s] is None else before[s]))
                 for s, df in new.items()]
        days = touched_days(*later, p).where(
            F.col("date").between(F.lit(window.start), F.lit(window.as_of))).checkpoint()
        rows = renewed_days(bank, shared, days, window, p)
    by_day = rows.groupBy(*DAY).agg(F.collect_list(F.struct(*LEDGER.names)).alias("rows"))
    if days is not None:
        # A day without rows any more replaces the rows that it had.
        by_day = days.join(by_day, DAY, "left").withColumn("rows", F.coalesce("rows", F.array()))
    write_batch(by_day.select(*DAYS.names), changes, run)
    if run % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(spark, changes, DAYS, DAY, snapshots)
    write_batch(spark.createDataFrame([(taken_in["bank"], taken_in["shared"])], TAKEN_IN), progress, run)
    return read_current(spark, changes, DAYS, DAY, snapshots).select(F.inline("rows"))
