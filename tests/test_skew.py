"""One owner holding every row, and results that ignore partitioning."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from pursefit.config import WINDOW
from pursefit.plans import ledger, ledger_sql
from pursefit.plans.ledger import audit_parts, build_ledger
from pursefit.sources.tables import read_table
from tests.conftest import data_root
from tests.helpers import duck_rows, spark_rows


def _one_owner(spark, base):
    bank = read_table(spark, base, "bank_txns").withColumn("owner_id", F.lit(1).cast("long"))
    shared = read_table(spark, base, "shared_expenses").withColumn("owner_id", F.lit(1).cast("long"))
    con = duckdb.connect()
    for t in ("bank_txns", "shared_expenses"):
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * REPLACE (CAST(1 AS BIGINT) AS owner_id) "
                    f"FROM read_parquet('{path}')")
    return bank, shared, con


def test_ledger_with_a_single_owner(spark):
    bank, shared, con = _one_owner(spark, os.path.join(data_root(), "sf0.01"))
    got = build_ledger(bank, shared, WINDOW.start, WINDOW.as_of)
    assert spark_rows(got) == duck_rows(con, ledger_sql.LEDGER_SQL, got.columns)


def test_audit_with_a_single_owner(spark):
    bank, shared, con = _one_owner(spark, os.path.join(data_root(), "sf0.01"))
    parts = {r.stage: (r.rows, r.total) for r in
             audit_parts(bank, shared, WINDOW.start, WINDOW.as_of).collect()}
    want = {r[1]: (r[3], r[4]) for r in con.sql(ledger_sql.RECONCILIATION_AUDIT_SQL).fetchall()}
    assert {k: (v[0], round(v[1], 2)) for k, v in parts.items()} == \
        {k: (v[0], round(v[1], 2)) for k, v in want.items()}


def test_results_do_not_depend_on_partitioning(spark):
    base = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(spark_rows(ledger.ledger_best_match(spark, base)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
