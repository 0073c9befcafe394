"""Spending, cash-flow and shared-expense summaries of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit import schemas
from pursefit.functions.dates import period_start
from pursefit.plans.corrections import latest_payloads
from pursefit.sources.tables import read_table


def group_balances(spark: SparkSession, base: str) -> DataFrame:
    """Running balance and activity per owner and shared-expense group."""
    shared = read_table(spark, base, "shared_expenses")
    return (shared.groupBy("owner_id", "group_id")
            .agg(F.max("group_name").alias("group_name"),
                 F.coalesce(F.sum("net_balance"), F.lit(0)).cast("decimal(18,2)").alias("balance"),
                 F.count_if(F.col("is_payment") == F.lit(False)).alias("expenses"),
                 F.count_if(F.col("is_payment")).alias("payments"),
                 F.count_if(F.col("net_balance").isNull()).alias("not_involved")))


def owner_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The owner's share of group expenses per month and category."""
    shared = read_table(spark, base, "shared_expenses").distinct()
    return (shared.where((F.col("is_payment") == F.lit(False)) & F.col("owed_share").isNotNull())
            .groupBy("owner_id", period_start("date", "month").alias("month"), "category")
            .agg(F.sum("owed_share").cast("decimal(18,2)").alias("owed"),
                 F.sum("paid_share").cast("decimal(18,2)").alias("paid"),
                 F.count(F.lit(1)).alias("expenses")))


def monthly_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    """Money in and out per owner, account and month."""
    bank = read_table(spark, base, "bank_txns")
    amt = F.col("amount")
    out = F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(18,2)")
    inflow = F.coalesce(-F.sum(F.when(amt < 0, amt)), F.lit(0)).cast("decimal(18,2)")
    return (bank.groupBy("owner_id", "account", period_start("date", "month").alias("month"))
            .agg(out.alias("outflow"), inflow.alias("inflow"),
                 F.count(F.lit(1)).alias("rows"))
            .select("owner_id", "account", "month", "outflow", "inflow",
                    (F.col("outflow") - F.col("inflow")).cast("decimal(18,2)").alias("net"),
                    "rows"))


def spend_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of spend per owner and category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot owner is summarised on every map task and merged, never gathered;
    each answer is one of the group's amounts with rank error of at most
    ``n / accuracy``.
    """
    bank = read_table(spark, base, "bank_txns")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (bank.where((F.col("amount") > 0) & F.col("category").isNotNull())
            .groupBy("owner_id", "category")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("owner_id", "category", "rows",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def settling_transfers(balances: DataFrame, group: list[str]) -> DataFrame:
    """Who pays whom how much, from the ``balance`` of each ``user_id`` in a ``group``.

    Debts are laid end to end, largest first, and so are credits.  All their
    ends, in order, cut both lines into stretches, each of one debtor and one
    creditor; so debtors and creditors never have to be paired off.
    """
    owes = F.col("balance") < 0
    in_order = (Window.partitionBy(*group, owes).orderBy(F.desc(F.abs("balance")), "user_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = (balances.where("balance != 0")
            .select(*group, F.sum(F.abs("balance")).over(in_order).alias("end"),
                    F.when(owes, F.col("user_id")).alias("payer"),
                    F.when(~owes, F.col("user_id")).alias("payee"))
            .groupBy(*group, "end").agg(F.max("payer").alias("payer"), F.max("payee").alias("payee")))
    along = Window.partitionBy(*group).orderBy("end")
    from_here = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (ends.select(
        *group, F.first("payer", ignorenulls=True).over(from_here).alias("payer_id"),
        F.first("payee", ignorenulls=True).over(from_here).alias("payee_id"),
        (F.col("end") - F.lag("end", 1, 0).over(along)).cast(schemas.MONEY).alias("amount"))
        .where("payer_id is not null and payee_id is not null"))


def group_settle_up(spark: SparkSession, base: str) -> DataFrame:
    """The few transfers that settle each shared-expense group, by the newest payloads."""
    live = latest_payloads(read_table(spark, base, "expense_payloads"),
                           read_table(spark, base, "expense_updates")).where(
        "deleted_at is null and group_id != 0")
    amount = F.coalesce(F.col("u.net_balance").try_cast(schemas.MONEY), F.lit(0))
    balances = (live.select("owner_id", "group_id", F.explode("users").alias("u"))
                .where("u.id is not null").groupBy("owner_id", "group_id", F.col("u.id").alias("user_id"))
                .agg(F.sum(amount).alias("balance")))
    return settling_transfers(balances, ["owner_id", "group_id"])
