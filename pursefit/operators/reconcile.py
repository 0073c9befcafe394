"""Reconciliation of a bank ledger against a shared-expense ledger.

Three matching steps, all per owner and all band joins on date and amount:

* settlements: outgoing wallet peer payments that settled a friend repayment
  the owner made; their bank ids are removed from the ledger;
* inflow netting: incoming wallet peer payments are reduced by the friend
  repayment they carried, the nearest in amount of the days before;
* group shares: a bank row that paid for a group expense is replaced by the
  owner's share of it, matched by marketplace name, rent name or category.

``lag`` is always the bank date minus the shared date in days.  Every step
is a join that leaves rows it does not concern as they are, so each bank row
takes one way through all of them.  The first two find a bank row by its id,
so one shuffle of the bank table serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursefit.config import RECONCILE, ReconcileParams
from pursefit.functions.text import starts_with_folded
from pursefit.operators.band_join import Band, band_join, bucket_of, buckets_covering
from pursefit.operators.matching import nearest_in_days, nearest_matching
from pursefit.operators.merge import collapse_copies, expand_copies

BANK_COLS = ["owner_id", "id", "name", "date", "category", "merchant_name",
             "account", "amount"]
# Columns that deal out bank rows to the group expenses they may match, beside the owner.
BUCKET = ["_cls", "_dk", "_ak", "_ck"]


def _peer(p: ReconcileParams) -> Column:
    return (F.col("account") == p.wallet_account) & (F.col("name") == p.peer_name)


def is_named(p: ReconcileParams) -> Column:
    """Whether a step treats the row by its name."""
    return F.col("name").isin(p.peer_name, p.rent_name) | starts_with_folded(
        F.col("name"), p.marketplace_prefix)


def _flag(c: Column) -> Column:
    """A predicate with null read as false."""
    return F.coalesce(c, F.lit(False))


# ------------------------------------------------------------ settlements
def match_settlements(bank: DataFrame, shared: DataFrame,
                      p: ReconcileParams = RECONCILE) -> DataFrame:
    """Pairs of outgoing wallet peer payments and the repayments they settled.

    One row per matching pair of input rows; repeated rows repeat pairs.
    """
    b = (bank.where(_peer(p) & (F.col("amount") > 0))
         .select("owner_id", F.col("id").alias("bank_id"),
                 F.col("date").alias("bank_date"), "amount"))
    s = (shared.where(F.col("is_payment") & (F.col("net_balance") > 0))
         .select(F.col("owner_id").alias("s_owner"),
                 F.col("id").alias("shared_id"),
                 F.col("date").alias("shared_date"), "net_balance", "description"))
    lo, hi = p.settle_lag
    pairs = band_join(
        b, s, on=[("owner_id", "s_owner")],
        bands=[Band("bank_date", "shared_date", lo, hi, "date"),
               Band("amount", "net_balance", -p.settle_tolerance,
                    p.settle_tolerance, "money")])
    return pairs.select(
        "owner_id", "bank_id", "bank_date", "amount", "shared_id", "shared_date",
        "net_balance", "description",
        F.datediff("bank_date", "shared_date").alias("lag_days"))


def _same_id(owner: str, name: str) -> Column:
    """The bank row that ``owner`` and ``name`` stand for; a null id is an id like any other."""
    return (F.col("owner_id") == F.col(owner)) & F.col("id").eqNullSafe(F.col(name))


def drop_ids(bank: DataFrame, ids: DataFrame) -> DataFrame:
    """Bank rows whose (owner_id, id) is not in ``ids``; those with a null id stay."""
    gone = ids.where("id is not null").select(
        F.col("owner_id").alias("_gone_owner"), F.col("id").alias("_gone_id"))
    return bank.join(gone, _same_id("_gone_owner", "_gone_id"), "left_anti")


def drop_settlements(bank: DataFrame, shared: DataFrame,
                     p: ReconcileParams = RECONCILE,
                     settle_bank: DataFrame | None = None) -> DataFrame:
    """Bank rows left after removing every row whose id settled a repayment.

    ``settle_bank`` is the bank table to look for settlements in (the whole
    table); ``bank`` may be a date-trimmed part of it.
    """
    pairs = match_settlements(settle_bank if settle_bank is not None else bank,
                              shared, p)
    return drop_ids(bank, pairs.select("owner_id", F.col("bank_id").alias("id")))


def mark_settlements(bank: DataFrame, settle_bank: DataFrame, shared: DataFrame,
                     p: ReconcileParams = RECONCILE) -> DataFrame:
    """Adds ``_settled``, true where :func:`drop_settlements` drops the row and null elsewhere."""
    settled = (match_settlements(settle_bank, shared, p).where("bank_id is not null")
               .select(F.col("owner_id").alias("_gone_owner"), F.col("bank_id").alias("_gone_id"))
               .distinct().withColumn("_settled", F.lit(True)))
    return (bank.join(settled, _same_id("_gone_owner", "_gone_id"), "left")
            .drop("_gone_owner", "_gone_id"))


# --------------------------------------------------------- inflow netting
def _repayments_received(shared: DataFrame) -> DataFrame:
    return (shared.where(F.col("is_payment") & (F.col("net_balance") < 0))
            .select(F.col("owner_id").alias("s_owner"), F.col("id").alias("s_id"),
                    F.col("date").alias("s_date"), F.col("net_balance").alias("s_net")))


def _is_inflow(p: ReconcileParams) -> Column:
    return _flag(_peer(p) & (F.col("amount") < 0))


def carried_repayments(bank: DataFrame, shared: DataFrame,
                       p: ReconcileParams = RECONCILE) -> DataFrame:
    """For each (owner, date, amount) of an incoming peer payment the repayment it carried,
    and the bank ids that have it."""
    inflows = bank.where(_is_inflow(p)).groupBy("owner_id", "date", "amount").agg(
        F.collect_set(F.struct("id")).alias("ids"))
    repaid = _repayments_received(shared).select(
        F.col("s_owner").alias("owner_id"), F.col("s_date").alias("date"),
        F.col("s_net").alias("value"), F.col("s_id").alias("id"))
    return nearest_in_days(inflows, repaid, p.inflow_lag, p.inflow_tolerance)


def net_inflows(rows: DataFrame, shared: DataFrame, p: ReconcileParams = RECONCILE,
                inflows_of: DataFrame | None = None) -> DataFrame:
    """Reduce incoming wallet peer payments by the repayment they carried.

    Each such row takes the repayment with the least amount gap, then least
    lag, then least shared id; the amount becomes amount minus its net balance.
    Other rows keep their amount; a null amount becomes 0.  Adds
    ``matched_shared_id``.  The choice depends on owner, date and amount only;
    ``inflows_of``, a table that holds all of ``rows``, saves working out
    ``rows`` twice.
    """
    source = rows if inflows_of is None else inflows_of
    carried = carried_repayments(source, shared, p).select(
        F.col("owner_id").alias("c_owner"), F.col("date").alias("c_date"),
        F.col("amount").alias("c_amount"), "best", F.inline("ids").alias("c_id"))
    # Differences, not equalities, so that rows already dealt out by id stay where they are.
    same = (_same_id("c_owner", "c_id") & (F.datediff("date", "c_date") == 0)
            & (F.col("amount") - F.col("c_amount") == 0) & _is_inflow(p))
    net = F.coalesce(F.col("amount") - F.col("best.value"), F.col("amount"), F.lit(0))
    return (rows.join(carried, same, "left")
            .withColumn("amount", net.cast("decimal(18,2)"))
            .withColumn("matched_shared_id", F.col("best.id"))
            .drop("c_owner", "c_date", "c_amount", "c_id", "best"))


def net_wallet_inflows(bank: DataFrame, shared: DataFrame,
                       p: ReconcileParams = RECONCILE) -> DataFrame:
    """Bank rows without settled peer payments, peer inflows netted."""
    kept = drop_settlements(bank, shared, p).select(*BANK_COLS)
    return net_inflows(kept, shared, p, inflows_of=bank)


# ------------------------------------------------------------ group shares
def _classes(p: ReconcileParams) -> list[dict]:
    """Bank-row classes by which name-based branches apply to them.

    Class bit 1: the name is the rent name; bit 2: the name has the
    marketplace prefix.  The general (same category) branch applies to every
    class.  Each class joins with the envelope of its branches' lag and
    amount bands; only the general-only class can key on the category.
    Classes that no name can have are left out.
    """
    prefix = p.marketplace_prefix.lower()
    both = p.rent_name[:len(prefix)].lower() == prefix
    out = []
    for cls in (0, 2, 3) if both else (0, 1, 2):
        branches = [(p.general_lag, p.general_tolerance)]
        if cls & 1:
            branches.append((p.rent_lag, p.rent_tolerance))
        if cls & 2:
            branches.append((p.marketplace_lag, p.marketplace_tolerance))
        lo = min(b[0][0] for b in branches)
        hi = max(b[0][1] for b in branches)
        tol = max(b[1] for b in branches)
        cents = int(tol * 100)
        out.append({"cls": cls, "lo": lo, "hi": hi, "dw": hi - lo + 1,
                    "tol": cents, "aw": max(2 * cents, 1), "by_category": cls == 0})
    return out


def _by_class(classes: list[dict], key: str) -> Column:
    """The value of ``key`` for the row's class; class 0's for rows without one."""
    expr = F.lit(classes[0][key])
    for c in classes[1:]:
        expr = F.when(F.col("_cls") == c["cls"], c[key]).otherwise(expr)
    return expr


def _group_expenses(shared: DataFrame, p: ReconcileParams) -> DataFrame:
    share = F.col(p.share_column)
    return (shared.where(F.col("net_balance").isNotNull()
                         & (F.col("is_payment") == F.lit(False))
                         & (F.col("paid_share") > 0))
            .select(F.col("owner_id").alias("e_owner"), F.col("id").alias("e_id"),
                    F.col("date").alias("e_date"), F.col("paid_share").alias("e_paid"),
                    share.alias("e_share"), F.col("category").alias("e_cat")))


def _with_buckets(rows: DataFrame, p: ReconcileParams) -> DataFrame:
    """Adds the ``BUCKET`` columns.

    Rows with a null name or the peer name have no class and match nothing,
    but keep bucket keys of their own, so they spread like the others.
    """
    classes = _classes(p)
    name = F.col("name")
    cls = F.when(name.isNull() | (name == p.peer_name), -1).otherwise(
        F.when(name == p.rent_name, 1).otherwise(0)
        + F.when(starts_with_folded(name, p.marketplace_prefix), 2).otherwise(0))
    rows = rows.withColumn("_cls", cls)
    day = F.unix_date("date").cast("long")
    cents = (F.col("amount") * 100).cast("long")
    return (rows
            .withColumn("_dk", bucket_of(day, _by_class(classes, "dw")))
            .withColumn("_ak", bucket_of(cents, _by_class(classes, "aw")))
            .withColumn("_ck", F.when(F.col("_cls") == 0, F.col("category")).otherwise(F.lit(""))))


def _distinct_in_buckets(rows: DataFrame, p: ReconcileParams) -> DataFrame:
    """Distinct bank rows with ``_copies``, for :func:`_share_pairs`.

    Copies share a bucket, so the shuffle that the join needs also brings them
    together, and rows of the join grouped by ``BUCKET`` too need no other.
    """
    return collapse_copies(_with_buckets(rows, p).repartition("owner_id", *BUCKET))


def _share_pairs(rows: DataFrame, shared: DataFrame, p: ReconcileParams) -> DataFrame:
    """Left band join of bank rows in buckets with group expenses."""
    classes = _classes(p)
    exp = _group_expenses(shared, p)
    spec = F.array(*[F.struct(F.lit(c["cls"]).alias("cls"), F.lit(c["lo"]).alias("lo"),
                              F.lit(c["hi"]).alias("hi"), F.lit(c["dw"]).alias("dw"),
                              F.lit(c["tol"]).alias("tol"), F.lit(c["aw"]).alias("aw"),
                              F.lit(c["by_category"]).alias("bycat"))
                     for c in classes])
    eday = F.unix_date("e_date").cast("long")
    ecents = (F.col("e_paid") * 100).cast("long")
    # lag = bank - expense in [lo, hi]  =>  bank day in [e + lo, e + hi]
    exp = (exp.withColumn("_k", F.explode(spec))
           .withColumn("_ecls", F.col("_k.cls"))
           .withColumn("_eck", F.when(F.col("_k.bycat"), F.col("e_cat")).otherwise(F.lit("")))
           .where(F.col("_eck").isNotNull())
           .withColumn("_edk", F.explode(buckets_covering(eday, F.col("_k.lo"), F.col("_k.hi"), F.col("_k.dw"))))
           .withColumn("_eak", F.explode(buckets_covering(ecents, -F.col("_k.tol"), F.col("_k.tol"), F.col("_k.aw"))))
           .drop("_k"))
    lag = F.datediff(rows["date"], exp["e_date"])
    gap = F.abs(exp["e_paid"] - rows["amount"])

    def branch(lag_range, tol) -> Column:
        return (gap <= F.lit(tol)) & lag.between(lag_range[0], lag_range[1])

    exact = ((F.col("_cls").bitwiseAND(1) == 1) & branch(p.rent_lag, p.rent_tolerance)) | \
            ((F.col("_cls").bitwiseAND(2) == 2) & branch(p.marketplace_lag, p.marketplace_tolerance)) | \
            ((rows["category"] == exp["e_cat"]) & branch(p.general_lag, p.general_tolerance))
    cond = ((rows["owner_id"] == exp["e_owner"]) & (rows["_cls"] == exp["_ecls"])
            & (rows["_ck"] == exp["_eck"]) & (rows["_dk"] == exp["_edk"])
            & (rows["_ak"] == exp["_eak"]) & exact)
    return rows.join(exp, cond, "left").drop("_ecls", "_eck", "_edk", "_eak")


def matched_expenses(rows: DataFrame, shared: DataFrame,
                     p: ReconcileParams = RECONCILE) -> DataFrame:
    """Bank rows with ``expense``, the id, share and category of a group expense they paid for.

    Rows with a null name or the peer name match none.  With
    ``p.group_matches == "all"`` a row is repeated for each expense it matches;
    with ``"best"`` it keeps only the one with the least amount gap, then least
    absolute lag, then least expense id.
    """
    rows = rows.select(*BANK_COLS)
    if p.group_matches == "all":
        return _share_pairs(_with_buckets(rows, p), shared, p).select(*BANK_COLS, F.when(
            F.col("e_id").isNotNull(), F.struct("e_id", "e_share", "e_cat")).alias("expense"))
    if p.group_matches == "best":
        pairs = _share_pairs(_distinct_in_buckets(rows, p), shared, p)
        rank = F.when(F.col("e_id").isNotNull(), F.struct(
            F.abs(F.col("e_paid") - F.col("amount")).alias("gap"),
            F.abs(F.datediff("date", "e_date")).alias("lag"), "e_id", "e_share", "e_cat"))
        return expand_copies(
            pairs.groupBy(*BUCKET, *BANK_COLS, "_copies").agg(F.min(rank).alias("expense"))
            .drop(*BUCKET))
    raise ValueError(f"group_matches must be 'all' or 'best', not {p.group_matches!r}")


def reconciled_category() -> Column:
    """The category of a row of :func:`matched_expenses` in the ledger."""
    return F.coalesce("expense.e_cat", "category")


def reconciled_amount() -> Column:
    share = F.when(F.col("expense").isNotNull(), F.col("expense.e_share"))
    return share.otherwise(F.col("amount")).cast("decimal(18,2)")


def apply_group_shares(rows: DataFrame, shared: DataFrame,
                       p: ReconcileParams = RECONCILE) -> DataFrame:
    """Replace bank rows that paid for a group expense by the owner's share of it.

    Adds ``group_shared_id``; see :func:`matched_expenses` for which rows match.
    """
    return matched_expenses(rows, shared, p).select(
        "owner_id", "id", "name", "date", reconciled_category().alias("category"),
        "merchant_name", "account", reconciled_amount().alias("amount"),
        F.col("expense.e_id").alias("group_shared_id"))


def group_share_totals(rows: DataFrame, shared: DataFrame,
                       p: ReconcileParams = RECONCILE) -> DataFrame:
    """Each distinct row with ``_copies``, ``_matches``, its number of group expenses,
    and ``_shares``, the sum of the owner's shares of them."""
    pairs = _share_pairs(_distinct_in_buckets(rows, p), shared, p)
    return pairs.groupBy(*BUCKET, *rows.columns, "_copies").agg(
        F.count("e_id").alias("_matches"), F.sum("e_share").alias("_shares")).drop(*BUCKET)


# ----------------------------------------------------- follow-up reports
def unmatched_repayments(bank: DataFrame, shared: DataFrame,
                         p: ReconcileParams = RECONCILE) -> DataFrame:
    """Repayments no bank row accounts for.

    A repayment the owner made (net balance > 0) needs a settling outgoing
    peer payment; one the owner received (< 0) needs an incoming peer payment
    by the netting rule, among bank rows the settlement step kept.
    """
    reps = (shared.where(F.col("is_payment") & F.col("net_balance").isNotNull()
                         & (F.col("net_balance") != 0))
            .select("owner_id", "id", "date", "net_balance", "description"))
    made = collapse_copies(reps.where(F.col("net_balance") > 0))
    got = collapse_copies(reps.where(F.col("net_balance") < 0))
    lo, hi = p.settle_lag
    out_peer = (bank.where(_peer(p) & (F.col("amount") > 0))
                .select(F.col("owner_id").alias("b_owner"), F.col("date").alias("b_date"),
                        F.col("amount").alias("b_amount")))
    made_hit = band_join(
        out_peer, made.select(F.col("owner_id").alias("r_owner"), F.col("id").alias("r_id"),
                              F.col("date").alias("r_date"), F.col("net_balance").alias("r_net")),
        on=[("b_owner", "r_owner")],
        bands=[Band("b_date", "r_date", lo, hi, "date"),
               Band("b_amount", "r_net", -p.settle_tolerance, p.settle_tolerance, "money")]
    ).select(F.col("r_owner").alias("owner_id"), F.col("r_id").alias("id"),
             F.col("r_date").alias("date"), F.col("r_net").alias("net_balance")).distinct()
    kept = drop_settlements(bank, shared, p)
    arrived = kept.where(_is_inflow(p)).select(
        "owner_id", "date", F.col("amount").alias("value"), "id")
    wanted = got.select("owner_id", "date", F.col("net_balance").alias("amount")).distinct()
    lo, hi = p.inflow_lag
    # Here the bank row is the later one, so the days count the other way.
    got_hit = nearest_in_days(wanted, arrived, (-hi, -lo), p.inflow_tolerance)
    open_made = made.join(made_hit, ["owner_id", "id", "date", "net_balance"], "left_anti")
    open_got = got.join(got_hit.withColumnRenamed("amount", "net_balance"),
                        ["owner_id", "date", "net_balance"], "left_anti")
    return expand_copies(open_made.unionByName(open_got)).select(
        "owner_id", "id", "date", "net_balance", "description")


# ------------------------------------------------- one-to-one settlement
def settle_one_to_one(bank: DataFrame, shared: DataFrame,
                      p: ReconcileParams = RECONCILE) -> DataFrame:
    """One-to-one assignment of peer inflows to friend repayments, as if visiting
    candidate pairs by gap, lag, shared id and bank id.

    Rows repeated in full count once; rows with a null id take no part.
    """
    inflows = (drop_settlements(bank, shared, p).where(_is_inflow(p))
               .select("owner_id", "id", "date", F.col("amount").alias("value")))
    repaid = _repayments_received(shared).toDF("owner_id", "id", "date", "value")
    return nearest_matching(inflows, repaid, p.inflow_lag, p.inflow_tolerance).select(
        "owner_id", F.col("left_id").alias("bank_id"), F.col("right_id").alias("shared_id"),
        F.col("gap").cast("decimal(18,2)").alias("gap"), F.col("days").alias("lag_days"))
