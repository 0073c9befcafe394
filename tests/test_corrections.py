"""Replays of the loads that correct stored tables."""

from __future__ import annotations

import os

from pursefit.plans import corrections
from pursefit.sources.tables import read_table
from tests.conftest import data_root
from tests.helpers import spark_rows


def test_syncing_twice_changes_nothing(spark):
    base = os.path.join(data_root(), "odd")
    names = ["expense_payloads", "expense_updates", "expense_groups", "category_rules"]
    rest = [read_table(spark, base, t) for t in names]
    once = corrections.synced_expenses(read_table(spark, base, "shared_expenses"), *rest)
    assert spark_rows(corrections.synced_expenses(once, *rest)) == spark_rows(once)


def test_restating_twice_changes_nothing(spark, scratch):
    base = os.path.join(data_root(), "sf0.01")
    assert corrections.restated_spend(spark, base, scratch).where("change != 0").count() > 0
    assert corrections.restated_spend(spark, base, scratch).where("change != 0").count() == 0
