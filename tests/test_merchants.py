"""Merchants told from payee names, on rows whose merchant was never learned from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pursefit import schemas
from pursefit.plans.learned import resolve_merchants, resolved_merchants


def test_held_out_merchants_are_found(spark, sf001):
    rows = resolve_merchants(spark, sf001)
    known = rows.where("held_out and name is not null and merchant_name is not null")
    right = known.agg(F.avg((F.col("resolved").eqNullSafe(F.col("merchant_name"))).cast("int"))).first()[0]
    assert right >= 0.95
    bank = spark.read.parquet(f"{sf001}/bank_txns.parquet")
    wanted = F.col("merchant_name").isNull() | F.col("id").rlike(r"\d$")
    assert rows.count() == bank.where(wanted).count()


@pytest.mark.parametrize("name", ["Straße Café", "STRASSE CAFÉ", " straße café\t", "Straße Café #1234",
                                  "STRASSE CAFÉ #7 "])
def test_spellings_of_a_payee_are_one(spark, name):
    def row(i, name, merchant):
        values = {"owner_id": 1, "id": i, "name": name, "merchant_name": merchant, "account": "a",
                  "date": dt.date(2023, 1, 1)}
        return tuple(values.get(f) for f in schemas.BANK_TXNS.names)

    bank = spark.createDataFrame(
        [row("a", "straße Café", "Café S"), row("b", "straße Café #9", "Café S"),
         row("c", "Unclear", "One"), row("d", "Unclear", "Two"), row("e1", name, None),
         row("f1", "Unclear", "One"), row("g1", None, None)], schemas.BANK_TXNS)
    found = {r["id"]: r["resolved"] for r in resolved_merchants(bank).collect()}
    assert found == {"e1": "Café S", "f1": None, "g1": None}
