"""Physical plans: no nested loops, Cartesian products or Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from pursefit.plans import fitness, ledger
from pursefit.sources import bank
from tests.conftest import data_root

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [ledger.ledger, ledger.ledger_best_match,
                                 ledger.net_wallet_inflows, ledger.match_settlements,
                                 bank.categorize_transactions_job])
def test_no_nested_loops(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = ledger.ledger(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(date,2023-04-12)" in plan
    assert "ReadSchema: struct<id:string,name:string,date:date" in plan


def _scans(df, table) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    columns = {"bank_txns": "merchant_name", "shared_expenses": "net_balance"}[table]
    return sum(line.count("Relation [") for line in plan.split("\n") if columns in line)


def test_ledger_reads_each_table_a_few_times(spark):
    df = ledger.ledger(spark, os.path.join(data_root(), "sf0.01"))
    assert 0 < _scans(df, "bank_txns") <= 3
    assert 0 < _scans(df, "shared_expenses") <= 4


def test_audit_nets_inflows_once(spark):
    df = ledger.reconciliation_audit(spark, os.path.join(data_root(), "sf0.01"))
    assert 0 < _scans(df, "bank_txns") <= 3
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Looking for the nearest repayment is the only step that sorts by value in both directions.
    assert plan.count("value#") and sum(
        "Window [last(" in line and "DESC" in line for line in plan.split("\n")) == 1


def _shuffles_of_first_table(df) -> int:
    """How often the plan deals out the rows of the table on the left of all joins."""
    node, found = df._jdf.queryExecution().executedPlan().initialPlan(), 0
    while not node.children().isEmpty():
        found += "Exchange" in node.nodeName()
        node = node.children().head()
    return found


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_audit_deals_out_bank_rows_twice(spark, large_tables):
    bank, shared = ledger._inputs(spark, large_tables)
    parts = ledger.audit_parts(bank, shared, ledger.WINDOW.start, ledger.WINDOW.as_of)
    # The third shuffle is that of the sums per owner.
    assert _shuffles_of_first_table(parts) == 3


def test_group_shares_deal_out_bank_rows_twice(spark, large_tables):
    assert _shuffles_of_first_table(ledger.apply_group_shares(spark, large_tables)) == 2


def test_vitals_window_is_applied_before_rows_are_keyed(spark):
    plan = fitness.vitals(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution() \
        .optimizedPlan().toString().split("\n")
    keyed = [i for i, line in enumerate(plan) if "Aggregate" in line]
    dated = [i for i, line in enumerate(plan) if "Filter" in line and "2023-04-12" in line]
    # Plans are printed from the result down to the scans.
    assert keyed and all(any(d > k for d in dated) for k in keyed)
    assert min(dated) > min(keyed)
