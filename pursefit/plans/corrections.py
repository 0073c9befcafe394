"""Loads that correct stored tables: old bank history, and edited shared expenses."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit import schemas
from pursefit.config import RECONCILE, ReconcileParams
from pursefit.operators.merge import last_per_key, new_keys_only
from pursefit.plans.ingest import bank_source
from pursefit.plans.ledger import build_ledger, telling_names
from pursefit.plans.refresh import BANK_STORED, DELETED, SHARED_STORED
from pursefit.session import run_folder
from pursefit.sources import bank as B
from pursefit.sources.published import Published
from pursefit.sources.shared import normalize_shared_expenses
from pursefit.sources.tables import conform, conform_columns, read_table


def backfill_outcomes(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """What becomes of every landed element, with the checks that it fails.

    The first sound element of a transaction that is not stored yet is
    ``stored`` and further ones are ``duplicate``.  A broken one is ``resolved``
    if its transaction is stored or comes sound anywhere else, and
    ``quarantined`` otherwise.  An element without an id can be neither.
    """
    key = ["owner_id", "transaction_id"]
    elements = B.explode_elements(pages).select(
        "landed_seq", "position", "owner_id", F.col("t.transaction_id").alias("transaction_id"),
        F.array_sort(B.violation_reasons()).alias("reasons"), "account", "t")
    spot = F.struct("landed_seq", "position")
    first = (elements.where(F.size("reasons") == 0).groupBy(*key)
             .agg(F.min(spot).alias("first")))
    held = stored.select("owner_id", F.col("id").alias("transaction_id")).distinct() \
        .withColumn("held", F.lit(True))
    is_held = F.col("held").isNotNull()
    outcome = (F.when(F.array_contains("reasons", "null_id"), "quarantined")
               .when(F.size("reasons") > 0, F.when(is_held | F.col("first").isNotNull(), "resolved")
                     .otherwise("quarantined"))
               .when(~is_held & (spot == F.col("first")), "stored").otherwise("duplicate"))
    return (elements.join(first, key, "left").join(held, key, "left")
            .withColumn("outcome", outcome).drop("first", "held"))


def backfill(tables: Published, base: str) -> DataFrame:
    """Add sound older bank history to ``tables``, and broken elements whole to a quarantine.

    Returns every element received with its outcome.
    """
    source = functools.partial(read_table, tables.spark, base)
    stored = tables.read("bank_txns", BANK_STORED, source("bank_txns"))
    found = backfill_outcomes(source("bank_backfill_pages"), stored).checkpoint()
    tables.append("bank_txns", B.typed_elements(found.where("outcome = 'stored'"),
                                                source("category_rules")), BANK_STORED)
    broken = found.where("outcome = 'quarantined'").drop("outcome")
    held = tables.read("backfill_quarantine", broken.schema)
    tables.append("backfill_quarantine",
                  new_keys_only(broken, held, ["landed_seq", "position"]), broken.schema)
    return found.select("landed_seq", "position", "owner_id", "transaction_id", "reasons",
                        "outcome")


def load_bank_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load older bank history and account for every element received.

    The corrected table is published below ``out``, where a refresh takes it
    up; loading the same pages again adds nothing.
    """
    tables = Published(spark, out or run_folder(spark, "backfill"))
    found = backfill(tables, base)
    tables.publish()
    return found


def latest_payloads(payloads: DataFrame, updates: DataFrame) -> DataFrame:
    """The last landing of every shared expense; all of ``updates`` landed after ``payloads``."""
    landed = payloads.withColumn("_later", F.lit(0)).unionByName(
        updates.withColumn("_later", F.lit(1)))
    return last_per_key(landed, ["owner_id", "id"], ["_later", "landed_seq"]).drop("_later")


def synced_expenses(stored: DataFrame, payloads: DataFrame, updates: DataFrame,
                    groups: DataFrame, rules: DataFrame) -> DataFrame:
    """The shared-expense table after the source's edits and deletions.

    The latest payload of an expense replaces all of its stored rows, or
    removes them if it is deleted.  Expenses without a payload stay as they are.
    """
    key = ["owner_id", "id"]
    latest = latest_payloads(payloads, updates)
    rows = conform_columns(normalize_shared_expenses(latest, groups, rules),
                           schemas.SHARED_COLUMNS, schemas.SHARED_EXPENSES)
    landed = payloads.select(*key).unionByName(updates.select(*key))
    return stored.select(*schemas.SHARED_COLUMNS).join(landed, key, "left_anti") \
        .select(*schemas.SHARED_COLUMNS).unionByName(rows)


def sync(tables: Published, base: str) -> DataFrame:
    """Bring the shared expenses of ``tables`` in line with their source; returns them."""
    source = functools.partial(read_table, tables.spark, base)
    payloads, updates = source("expense_payloads"), source("expense_updates")
    stored = tables.read("shared_expenses", SHARED_STORED, source("shared_expenses"))
    marks = [t.select("owner_id", "id", "landed_seq", "deleted_at") for t in (payloads, updates)]
    tables.replace("shared_expenses_deleted", conform(
        latest_payloads(*marks).where("deleted_at is not null"), DELETED))
    return tables.replace("shared_expenses", synced_expenses(
        stored, payloads, updates, source("expense_groups"), source("category_rules")))


def sync_shared_expenses(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the synced shared-expense table below ``out`` and return it."""
    tables = Published(spark, out or run_folder(spark, "sync"))
    synced = sync(tables, base)
    tables.publish()
    return synced


def restated_spend(spark: SparkSession, base: str, out: str | None = None,
                   start: dt.date = dt.date(2021, 3, 15), end: dt.date = dt.date(2023, 7, 5),
                   p: ReconcileParams = RECONCILE) -> DataFrame:
    """Monthly spend before and after every landed correction, and the change.

    Older bank history, new bank pages without their broken elements, and the
    source's edits of shared expenses go into the stored tables, which are
    published together below ``out``.  Another run there finds nothing to
    correct, so every change is 0.
    """
    tables = Published(spark, out or run_folder(spark, "restated"))
    source = functools.partial(read_table, spark, base)

    def spend(name: str) -> DataFrame:
        bank = tables.read("bank_txns", BANK_STORED, source("bank_txns"))
        led = build_ledger(telling_names(bank, p),
                           tables.read("shared_expenses", SHARED_STORED, source("shared_expenses")),
                           start, end, p)
        return led.groupBy("owner_id", "month", "category").agg(F.sum("amount").alias(name))

    reported = spend("reported")
    backfill(tables, base)
    bank = tables.read("bank_txns", BANK_STORED, source("bank_txns"))
    tables.append("bank_txns", bank_source(source("category_rules"), storable_only=True).increment(
        source("bank_pages"), bank), BANK_STORED)
    sync(tables, base)
    tables.publish()
    both = reported.unionByName(spend("corrected"), allowMissingColumns=True)
    amounts = [F.coalesce(F.sum(c), F.lit(0)).cast(schemas.MONEY).alias(c)
               for c in ("reported", "corrected")]
    return (both.groupBy("owner_id", "month", "category").agg(*amounts)
            .withColumn("change", (F.col("corrected") - F.col("reported")).cast(schemas.MONEY)))
