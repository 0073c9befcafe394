"""Broken bank elements, from a page made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pursefit import schemas
from pursefit.plans.ingest import bank_source
from pursefit.sources.bank import bank_page_violations
from pursefit.sources.tables import read_table, table_path
from pursefit.streaming import aggregates
from tests.conftest import data_root
from tests.helpers import spark_rows

DAY = "2023-06-01"


def element(transaction_id, date=DAY, amount="5.00"):
    fields = schemas.BANK_PAGES["transactions"].dataType.elementType.names
    values = {"transaction_id": transaction_id, "date": date, "name": "Shop",
              "amount": None if amount is None else Decimal(amount)}
    return tuple(values.get(f) for f in fields)


def page(seq, *elements):
    values = {"landed_seq": seq, "owner_id": 1, "account": "a", "request_id": f"r{seq}",
              "page_offset": 0, "total_transactions": len(elements), "transactions": [*elements]}
    return tuple(values[f] for f in schemas.BANK_PAGES.names)


PAGES = [page(1, element(None), element("x", "2023-02-30"), element("y", amount=None),
              element("good"), element("", None, None)),
         page(2, element("x"), element("good", amount="9.00"), element(None, amount="7.00"))]


def test_violations_and_full_increment(spark):
    pages = spark.createDataFrame(PAGES, schemas.BANK_PAGES)
    found = {(r.landed_seq, r.position, r.reason) for r in bank_page_violations(pages).collect()}
    assert found == {(1, 0, "null_id"), (1, 1, "bad_date"), (1, 2, "null_amount"),
                     (1, 4, "null_id"), (1, 4, "bad_date"), (1, 4, "null_amount"),
                     (2, 2, "null_id")}
    rules = read_table(spark, os.path.join(data_root(), "sf0.001"), "category_rules")
    stored = spark.createDataFrame([], schemas.BANK_TXNS)
    every = bank_source(rules).increment(pages, stored)
    assert {(r.id, r.date, r.amount) for r in every.collect()} == {
        (None, dt.date(2023, 6, 1), Decimal("5.00")), ("x", None, Decimal("5.00")),
        ("y", dt.date(2023, 6, 1), None), ("good", dt.date(2023, 6, 1), Decimal("5.00")),
        ("", None, None)}
    sound = bank_source(rules, storable_only=True).increment(pages, stored)
    assert {r.id for r in sound.collect()} == {"x", "good"}


def test_daily_spend_counts_a_null_id_once_however_batches_fall(spark, scratch):
    results = []
    for parts in ([PAGES], [[p] for p in PAGES]):
        base = os.path.join(scratch, f"t{len(parts)}")
        work = os.path.join(scratch, f"w{len(parts)}")
        for part in parts:
            spark.createDataFrame(part, schemas.BANK_PAGES).coalesce(1).write.mode(
                "append").parquet(table_path(base, "bank_pages"))
            got = aggregates.stream_daily_spend(spark, base, work=work)
        results.append(spark_rows(got))
    assert results[0] == results[1]
    assert {(r[3], r[5]) for r in results[0]} == {(Decimal("10.00"), 3)}
