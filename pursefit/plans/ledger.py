"""The reconciled spending ledger and the reports built on it.

The ledger is, per owner: every bank row, less settled outgoing peer
payments, with peer inflows netted against the repayments they carried and
group-expense payments replaced by the owner's share, plus the shares that
friends paid for the owner, less excluded payees, inside a trailing window.
Every bank row keeps its date through the stages, so the window is applied
to the bank side before any join; the shared side is trimmed only to the
window widened by the join tolerances, which keeps edge matches exact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.config import RECONCILE, WINDOW, ReconcileParams, ReviewWindow
from pursefit.functions.dates import calendar_dimension, period_start
from pursefit.operators import reconcile as R
from pursefit.session import ensure_checkpoint_dir
from pursefit.sources.tables import read_table

STAGES = ["input", "settlements_dropped", "inflows_netted", "group_shares",
          "shares_appended", "names_excluded", "windowed"]


def _in_window(start: dt.date, end: dt.date, col: str = "date") -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def shares_paid_by_others(shared: DataFrame, start: dt.date, end: dt.date,
                          p: ReconcileParams = RECONCILE) -> DataFrame:
    """Group expenses friends paid for, as ledger rows of the owner's share."""
    return (shared.where(F.col("net_balance").isNotNull() & (F.col("paid_share") == 0)
                         & (F.col("is_payment") == F.lit(False)) & _in_window(start, end))
            .select("owner_id", F.col("id").cast("string").alias("id"),
                    F.col("description").alias("name"), "date", "category",
                    F.lit(None).cast("string").alias("merchant_name"),
                    F.lit(p.shared_account).alias("account"),
                    F.col("owed_share").cast("decimal(18,2)").alias("amount")))


def _excluded(p: ReconcileParams) -> Column:
    drop = F.col("name").isin(*p.excluded_names) | F.col("name").startswith(p.excluded_prefix)
    return F.coalesce(drop, F.lit(False))


def exclude_names(rows: DataFrame, p: ReconcileParams = RECONCILE) -> DataFrame:
    """Drop excluded payees: exact names and a case-sensitive prefix.
    Rows with a null name stay."""
    return rows.where(~_excluded(p))


def telling_names(bank: DataFrame, p: ReconcileParams = RECONCILE) -> DataFrame:
    """Bank rows with only those names and accounts that a ledger step asks for.

    Reports that show neither move far less text this way.
    """
    kept = R.is_named(p) | _excluded(p) | F.col("name").isNull()
    return bank.withColumns({
        "name": F.when(kept, F.col("name")).otherwise(""),
        "account": F.when(F.col("account") == p.wallet_account, F.col("account"))})


def is_variable(p: ReconcileParams = RECONCILE) -> Column:
    """False for fixed categories, true for any other, null included."""
    return ~F.coalesce(F.col("category").isin(*p.fixed_categories), F.lit(False))


def finish(rows: DataFrame, p: ReconcileParams = RECONCILE) -> DataFrame:
    return rows.select(
        "owner_id", "id", "name", "date", "category", "merchant_name", "account",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        is_variable(p).alias("is_variable"),
        period_start("date", "week").alias("week"),
        period_start("date", "month").alias("month"))


def _shared_margin(shared: DataFrame, start: dt.date, end: dt.date,
                   p: ReconcileParams) -> DataFrame:
    """Shared rows that can match a bank row dated in [start, end]."""
    lags = [p.inflow_lag, p.rent_lag, p.marketplace_lag, p.general_lag]
    lo = min(a for a, _ in lags)
    hi = max(b for _, b in lags)
    # lag = bank - shared in [lo, hi]  =>  shared in [bank - hi, bank - lo]
    return shared.where(_in_window(start - dt.timedelta(days=hi),
                                   end - dt.timedelta(days=lo)))


def ledger_stages(bank: DataFrame, shared: DataFrame, start: dt.date, end: dt.date,
                  p: ReconcileParams = RECONCILE, trim: bool = True) -> dict[str, DataFrame]:
    """The ledger after each reconciliation stage, keyed by stage name.

    With ``trim`` the bank side is cut to the window before matching (the
    result of the last stage is unchanged; earlier stages then hold only
    window rows).  Settlements always look at the whole bank table, since a
    settled id removes every row carrying it.
    """
    stages: dict[str, DataFrame] = {}
    rows = bank.where(_in_window(start, end)) if trim else bank
    near = _shared_margin(shared, start, end, p) if trim else shared
    stages["input"] = rows.select(*R.BANK_COLS)
    dropped = R.drop_settlements(rows, shared, p, settle_bank=bank).select(*R.BANK_COLS)
    stages["settlements_dropped"] = dropped
    netted = R.net_inflows(dropped, near, p, inflows_of=rows).drop("matched_shared_id")
    stages["inflows_netted"] = netted
    grouped = R.apply_group_shares(netted, near, p).drop("group_shared_id")
    stages["group_shares"] = grouped
    appended = grouped.unionByName(shares_paid_by_others(shared, start, end, p))
    stages["shares_appended"] = appended
    excluded = exclude_names(appended, p)
    stages["names_excluded"] = excluded
    stages["windowed"] = excluded.where(_in_window(start, end))
    return stages


def build_ledger(bank: DataFrame, shared: DataFrame, start: dt.date, end: dt.date,
                 p: ReconcileParams = RECONCILE) -> DataFrame:
    """The reconciled ledger for bank rows dated in [start, end]."""
    return finish(ledger_stages(bank, shared, start, end, p)["windowed"], p)


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "bank_txns"), read_table(spark, base, "shared_expenses")


# ------------------------------------------------------------------ jobs
def ledger(spark: SparkSession, base: str, window: ReviewWindow = WINDOW,
           p: ReconcileParams = RECONCILE) -> DataFrame:
    """Reconciled ledger of the trailing window ending at ``window.as_of``."""
    bank, shared = _inputs(spark, base)
    return build_ledger(bank, shared, window.start, window.as_of, p)


def ledger_best_match(spark: SparkSession, base: str, window: ReviewWindow = WINDOW,
                      p: ReconcileParams = RECONCILE) -> DataFrame:
    """The ledger with at most one group-expense share per bank row."""
    return ledger(spark, base, window, replace(p, group_matches="best"))


def match_settlements(spark: SparkSession, base: str,
                      p: ReconcileParams = RECONCILE) -> DataFrame:
    bank, shared = _inputs(spark, base)
    return R.match_settlements(bank, shared, p)


def net_wallet_inflows(spark: SparkSession, base: str,
                       p: ReconcileParams = RECONCILE) -> DataFrame:
    bank, shared = _inputs(spark, base)
    return R.net_wallet_inflows(bank, shared, p).select(
        *R.BANK_COLS, "matched_shared_id")


def apply_group_shares(spark: SparkSession, base: str,
                       p: ReconcileParams = RECONCILE) -> DataFrame:
    bank, shared = _inputs(spark, base)
    netted = R.net_wallet_inflows(bank, shared, p).drop("matched_shared_id")
    return R.apply_group_shares(netted, shared, p).select(*R.BANK_COLS, "group_shared_id")


def unmatched_repayments(spark: SparkSession, base: str,
                         p: ReconcileParams = RECONCILE) -> DataFrame:
    bank, shared = _inputs(spark, base)
    return R.unmatched_repayments(bank, shared, p)


def settle_one_to_one(spark: SparkSession, base: str,
                      p: ReconcileParams = RECONCILE) -> DataFrame:
    bank, shared = _inputs(spark, base)
    ensure_checkpoint_dir(spark)
    return R.settle_one_to_one(bank, shared, p)


def audit_parts(bank: DataFrame, shared: DataFrame, start: dt.date, end: dt.date,
                p: ReconcileParams = RECONCILE) -> DataFrame:
    """Per bank owner and stage, the row count and amount total of the untrimmed
    ledger stages, from one pass of the matching chain.

    Every distinct bank row keeps what each step makes of it side by side:
    whether its id is settled, its netted amount, and how many group expenses
    it matches and their shares.  One sum per owner then gives all stages.
    """
    telling = telling_names(bank, p).select(
        "owner_id", "id", "date", "category", "amount", "name", "account")
    rows = R.mark_settlements(telling, bank, shared, p).withColumn("_input", F.col("amount"))
    netted = R.net_inflows(rows, shared, p, inflows_of=bank).drop(
        "id", "account", "matched_shared_id")
    shares = R.group_share_totals(netted, shared, p)
    kept, here = ~_excluded(p), _in_window(start, end)
    alive = F.col("_settled").isNull()
    n = F.col("_copies")
    after = F.greatest(F.col("_matches"), F.lit(1)) * n
    total = F.when(F.col("_matches") > 0, F.col("_shares")).otherwise(F.col("amount")) * n

    def sums(df: DataFrame, figures: dict[str, tuple[Column, Column, Column]],
             prefix: str) -> DataFrame:
        return df.groupBy("owner_id").agg(*[
            F.struct(F.coalesce(F.sum(F.when(which, count)), F.lit(0)).alias("rows"),
                     F.coalesce(F.sum(F.when(which, value)), F.lit(0))
                     .cast("decimal(20,2)").alias("total")).alias(f"{prefix}{stage}")
            for stage, (which, count, value) in figures.items()])

    of_bank = sums(shares, {
        "input": (F.lit(True), n, F.col("_input") * n),
        "settlements_dropped": (alive, n, F.col("_input") * n),
        "inflows_netted": (alive, n, F.col("amount") * n),
        "group_shares": (alive, after, total),
        "shares_appended": (alive, after, total),
        "names_excluded": (alive & kept, after, total),
        "windowed": (alive & kept & here, after, total)}, "")
    one = F.lit(1)
    appended = sums(shares_paid_by_others(shared, start, end, p), {
        "shares_appended": (F.lit(True), one, F.col("amount")),
        "names_excluded": (kept, one, F.col("amount")),
        "windowed": (kept & here, one, F.col("amount"))}, "more_")

    def figure(stage: str, field: str) -> Column:
        own = F.col(f"{stage}.{field}")
        more = f"more_{stage}"
        return own + F.coalesce(F.col(f"{more}.{field}"), F.lit(0)) \
            if more in appended.columns else own

    return of_bank.join(appended, "owner_id", "left").select("owner_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("stage_order"), F.lit(stage).alias("stage"),
                 figure(stage, "rows").cast("long").alias("rows"),
                 figure(stage, "total").cast("decimal(20,2)").alias("total"))
        for i, stage in enumerate(STAGES, 1)])))


def reconciliation_audit(spark: SparkSession, base: str, window: ReviewWindow = WINDOW,
                         p: ReconcileParams = RECONCILE) -> DataFrame:
    """Rows and amount total per owner after each ledger stage, untrimmed,
    with changes from the previous stage."""
    bank, shared = _inputs(spark, base)
    w = Window.partitionBy("owner_id").orderBy("stage_order")
    total = F.col("total").cast("decimal(18,2)")
    return audit_parts(bank, shared, window.start, window.as_of, p).select(
        "owner_id", "stage", "stage_order", "rows", total.alias("total"),
        (F.col("rows") - F.lag("rows").over(w)).alias("rows_delta"),
        (total - F.lag(total).over(w)).cast("decimal(18,2)").alias("total_delta"))


# ------------------------------------------------- reports over the ledger
def weekly_variable_spend(spark: SparkSession, base: str,
                          window: ReviewWindow = WINDOW) -> DataFrame:
    """Variable spend per owner, week and category (null categories left out)."""
    led = ledger(spark, base, window)
    return (led.where(F.col("is_variable") & F.col("category").isNotNull())
            .groupBy("owner_id", "week", "category")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount")))


def trailing_sums(led: DataFrame, as_of: dt.date, predicate: Column,
                  prefix: str) -> list[Column]:
    """Sums over the last week (8 calendar days) and last twelve weeks."""
    week_from = F.date_sub(F.lit(as_of), 7)
    quarter_from = F.date_sub(F.lit(as_of), 84)
    wk = F.coalesce(F.sum(F.when(predicate & (F.col("date") >= week_from), F.col("amount"))),
                    F.lit(0)).cast("decimal(18,2)")
    qt = F.coalesce(F.sum(F.when(predicate & (F.col("date") >= quarter_from), F.col("amount"))),
                    F.lit(0)).cast("decimal(18,2)")
    return [wk.alias(f"week_{prefix}"), qt.alias(f"quarter_{prefix}")]


def delta(week: str, quarter: str) -> Column:
    return F.col(week).cast("double") - F.col(quarter).cast("double") / 12.0


def trailing_spend_by_category(spark: SparkSession, base: str,
                               window: ReviewWindow = WINDOW) -> DataFrame:
    led = ledger(spark, base, window)
    sums = trailing_sums(led, window.as_of, F.lit(True), "amount")
    return (led.groupBy("owner_id", "category").agg(*sums)
            .select("owner_id", "category", "week_amount", "quarter_amount",
                    delta("week_amount", "quarter_amount").alias("delta")))


def recent_transactions(spark: SparkSession, base: str, window: ReviewWindow = WINDOW,
                        n: int = 50) -> DataFrame:
    """The ``n`` newest ledger rows per owner, amounts in whole dollars.

    A per-owner top-k: Spark plans it as a window group limit, which keeps at
    most ``n`` rows per owner on each task before the shuffle.
    """
    led = ledger(spark, base, window)
    # Name, account and merchant only settle rows that tie on every listed key.
    order = [F.col("date").desc(), F.col("id").asc_nulls_first(),
             F.col("amount").asc_nulls_first(), F.col("category").asc_nulls_first(),
             F.col("name").asc_nulls_first(), F.col("account").asc_nulls_first(),
             F.col("merchant_name").asc_nulls_first()]
    w = Window.partitionBy("owner_id").orderBy(*order)
    return (led.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("owner_id", F.col("rank").cast("int"), "date", "name", "account",
                    "category", F.col("amount").cast("long").alias("amount")))


def monthly_category_spend(spark: SparkSession, base: str,
                           start: dt.date = dt.date(2022, 3, 16),
                           end: dt.date = dt.date(2023, 7, 5),
                           p: ReconcileParams = RECONCILE) -> DataFrame:
    """Reconciled spend per owner, month and category over a long window."""
    bank, shared = _inputs(spark, base)
    led = build_ledger(bank, shared, start, end, p)
    return (led.groupBy("owner_id", "month", "category")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"),
                 F.count(F.lit(1)).alias("rows"),
                 F.max("is_variable").alias("variable")))


def ledger_drift(spark: SparkSession, base: str, start: dt.date = dt.date(2022, 3, 16),
                 end: dt.date = dt.date(2023, 7, 5), p: ReconcileParams = RECONCILE) -> DataFrame:
    """Per owner and month, how far the stored bank categories and those of the
    reconciled ledger disagree: a high drift shows rules worth adding.  Shares
    that the ledger appends stem from no bank row and do not count."""
    bank, shared = _inputs(spark, base)
    netted = ledger_stages(bank, shared, start, end, p)["inflows_netted"]
    near = _shared_margin(shared, start, end, p)
    rows = exclude_names(R.matched_expenses(netted, near, p), p)
    differs = ~R.reconciled_category().eqNullSafe(F.col("category"))
    amount = F.abs(R.reconciled_amount())
    return (rows.groupBy("owner_id", period_start("date", "month").alias("month"))
            .agg(F.count("*").alias("rows"), F.count_if(differs).alias("differing"),
                 F.count_if(differs & F.col("category").isNull()).alias("filled"),
                 F.coalesce(F.sum(F.when(differs, amount)), F.lit(0)).cast("decimal(18,2)")
                 .alias("differing_amount"))
            .withColumn("drift", F.col("differing") / F.col("rows")))


def daily_spend_calendar(spark: SparkSession, base: str, window: ReviewWindow = WINDOW,
                         p: ReconcileParams = RECONCILE) -> DataFrame:
    """Every day of the review window for every ledger owner, with that day's
    ledger spend and variable spend (0 on days without rows), for charts
    that need a dense daily axis."""
    bank, shared = _inputs(spark, base)
    led = build_ledger(bank, shared, window.start, window.as_of, p)
    daily = led.groupBy("owner_id", "date").agg(
        F.sum("amount").alias("spend"),
        F.sum(F.when(F.col("is_variable"), F.col("amount"))).alias("variable_spend"))
    # An owner has a row for each day of the window at most, so the days fit a map.
    by_owner = daily.groupBy("owner_id").agg(F.map_from_entries(F.collect_list(
        F.struct("date", F.struct("spend", "variable_spend")))).alias("sums"))
    days = calendar_dimension(by_owner.withColumns(
        {"start": F.lit(window.start), "end": F.lit(window.as_of)}))
    day = F.try_element_at("sums", F.col("date"))
    return days.select(
        "owner_id", "date", "week", "month", "quarter",
        *[F.coalesce(day[c], F.lit(0)).cast("decimal(18,2)").alias(c)
          for c in ("spend", "variable_spend")])
