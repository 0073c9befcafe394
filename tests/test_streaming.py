"""Streaming jobs: micro-batches, a restart in the middle, equality with batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pursefit.config import WINDOW
from pursefit.operators.merge import first_per_key
from pursefit.plans import ingest
from pursefit.plans.ledger import build_ledger
from pursefit.sources.bank import explode_elements
from pursefit.sources.tables import read_table, table_path
from pursefit.streaming import aggregates, ingest as stream_ingest
from pursefit.streaming.aggregates import daily_totals
from pursefit.streaming.ledger import stream_ledger
from tests.conftest import data_root
from tests.helpers import spark_rows


def _stage(spark, scratch, landed, stored, parts=4):
    """A table folder whose landed table is a landing folder of ``parts``
    files in landed_seq order; returns (base, function landing part k)."""
    src = os.path.join(data_root(), "sf0.01")
    base = os.path.join(scratch, "tables")
    for name in stored:
        read_table(spark, src, name).write.parquet(table_path(base, name))
    table = read_table(spark, src, landed)
    seqs = sorted(r.landed_seq for r in table.select("landed_seq").collect())
    cuts = [seqs[len(seqs) * k // parts] for k in range(parts)] + [seqs[-1] + 1]

    def land(k):
        (table.where((F.col("landed_seq") >= cuts[k]) & (F.col("landed_seq") < cuts[k + 1]))
         .coalesce(1).write.mode("append").parquet(table_path(base, landed)))
    return src, base, land


def test_bank_stream_restart_equals_batch(spark, scratch):
    src, base, land = _stage(spark, scratch, "bank_pages", ["bank_txns", "category_rules"])
    work = os.path.join(scratch, "work")
    land(0)
    land(1)
    first = stream_ingest.stream_ingest_bank(spark, base, work=work).count()
    land(2)
    land(3)
    got = stream_ingest.stream_ingest_bank(spark, base, work=work)
    want = ingest.ingest_bank_pages(spark, src)
    assert 0 < first < want.count()
    assert spark_rows(got, want.columns) == spark_rows(want)


@pytest.mark.parametrize(("landed", "stored", "stream", "batch"), [
    ("expense_payloads", ["shared_expenses", "expense_groups", "category_rules"],
     stream_ingest.stream_ingest_shared_expenses, ingest.ingest_shared_expenses),
    ("activity_payloads", ["activities"],
     stream_ingest.stream_ingest_activities, ingest.ingest_activities)])
def test_shared_and_activity_streams_restart(spark, scratch, landed, stored, stream, batch):
    src, base, land = _stage(spark, scratch, landed, stored, parts=3)
    work = os.path.join(scratch, "work")
    for k in range(3):
        land(k)
        got = stream(spark, base, work=work)
    want = batch(spark, src)
    assert spark_rows(got, want.columns) == spark_rows(want)


def _wearable_parts(spark, scratch):
    """A folder whose wearable tables land in two parts; returns it and the landing function."""
    parts = [_stage(spark, scratch, name, [], parts=2) for name in (
        "heart_payloads", "sleep_payloads", "metric_payloads")]
    src, base, _ = parts[0]
    return src, base, lambda k: [land(k) for _, _, land in parts]


def test_wearable_stream_restart(spark, scratch):
    src, base, land = _wearable_parts(spark, scratch)
    for k in range(2):
        land(k)
        got = stream_ingest.stream_ingest_wearables(spark, base, work=os.path.join(scratch, "w"))
    heart = ingest.ingest_heart_rates(spark, src).select(
        "owner_id", F.lit("heart").alias("table_name"), "id", "date")
    sleep = ingest.ingest_sleeps(spark, src).select(
        "owner_id", F.lit("sleep").alias("table_name"), "id", "date")
    body = ingest.ingest_body_metrics(spark, src).select(
        "owner_id", F.col("metric").alias("table_name"), "id", "date")
    want = heart.unionByName(sleep).unionByName(body)
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_keys_that_are_stored_or_came_before_never_count_as_new(spark, scratch):
    schema = StructType([StructField("owner_id", LongType()), StructField("id", LongType())])
    base, rows = os.path.join(scratch, "t"), spark.range(500).select(
        F.when(F.col("id") > 9, F.lit(1)).cast("long").alias("owner_id"), "id")
    rows.coalesce(1).write.parquet(f"{base}/stored")
    source, found = ingest.Source(["owner_id", "id"], lambda landed: landed), {}
    for first, last in ((490, 510), (505, 520), (0, 10), (515, 530)):
        landed = spark.range(first, last).select(F.lit(1).cast("long").alias("owner_id"), "id")
        landed.unionByName(landed).coalesce(1).write.mode("append").parquet(f"{base}/landed")

        stream_ingest.each_new_row(
            stream_ingest.landed_stream(spark, f"{base}/landed", schema), source, f"{scratch}/c",
            lambda new, batch_id: found.update({batch_id: [r["id"] for r in new.collect()]}),
            stream_ingest.landed_stream(spark, f"{base}/stored", schema))
    assert {b: sorted(ids) for b, ids in found.items()} == {
        0: [*range(500, 510)], 1: [*range(510, 520)], 2: [*range(10)], 3: [*range(520, 530)]}


def test_daily_spend_stream_restart_counts_each_id_once(spark, scratch):
    src, base, land = _stage(spark, scratch, "bank_pages", [], parts=12)
    work = os.path.join(scratch, "work")
    land(0)
    aggregates.stream_daily_spend(spark, base, work=work).count()
    for k in range(1, 12):
        land(k)
    got = aggregates.stream_daily_spend(spark, base, work=work)
    el = explode_elements(read_table(spark, src, "bank_pages")).select(
        "owner_id", F.col("t.transaction_id").alias("id"), "landed_seq", "position", "account",
        F.try_to_date(F.col("t.date"), "yyyy-MM-dd").alias("date"), F.col("t.amount").alias("amount"))
    first = first_per_key(el, ["owner_id", "id"], ["landed_seq", "position"])
    want = daily_totals(first.where(F.col("date").isNotNull()))
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_latest_vitals_stream_restart(spark, scratch):
    src, base, land = _wearable_parts(spark, scratch)
    for k in range(2):
        land(k)
        got = aggregates.stream_latest_vitals(spark, base, work=os.path.join(scratch, "w"))
    readings = aggregates.readings(read_table(spark, src, "heart_payloads"),
                                   read_table(spark, src, "sleep_payloads"),
                                   read_table(spark, src, "metric_payloads"))
    from pursefit.plans.fitness import latest_readings
    want = latest_readings(readings)
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_change_log_compaction_keeps_the_current_table(spark, scratch):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from pursefit.streaming.storage import compact, read_current, write_batch
    schema = StructType([StructField("k", StringType()), StructField("v", DoubleType()),
                         StructField("n", LongType())])
    changes, snaps = os.path.join(scratch, "changes"), os.path.join(scratch, "snaps")
    batches = [[("a", 1.0, 1), ("b", 2.0, 1)], [("a", 3.0, 2)], [("c", None, 1)],
               [("b", 5.0, 2), ("a", 6.0, 3)]]
    for i, rows in enumerate(batches[:3]):
        write_batch(spark.createDataFrame(rows, schema), changes, i)
    assert compact(spark, changes, schema, ["k"], snaps) == 2
    write_batch(spark.createDataFrame(batches[3], schema), changes, 3)
    got = {r.k: (r.v, r.n) for r in read_current(spark, changes, schema, ["k"], snaps).collect()}
    assert got == {"a": (6.0, 3), "b": (5.0, 2), "c": (None, 1)}
    assert compact(spark, changes, schema, ["k"], snaps) == 3
    again = {r.k: (r.v, r.n) for r in read_current(spark, changes, schema, ["k"], snaps).collect()}
    assert again == got


def test_backfill_plan_stream_restart(spark, scratch):
    src, base, land = _wearable_parts(spark, scratch)
    for k in range(2):
        land(k)
        got = aggregates.stream_backfill_plan(spark, base, work=os.path.join(scratch, "w"))
    want = ingest.backfill_windows_job(spark, src)
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_ledger_stream_restart(spark, scratch):
    """The streams run ahead of each other; the last ledger equals one built in a single run."""
    tables = ["bank_txns", "shared_expenses", "expense_groups", "category_rules"]
    src, base, land_bank = _stage(spark, scratch, "bank_pages", tables, parts=2)
    _, _, land_shared = _stage(spark, scratch, "expense_payloads", [], parts=2)
    work = os.path.join(scratch, "work")
    land_shared(0)
    land_bank(0)
    first = spark_rows(stream_ledger(spark, base, work=work))
    land_bank(1)
    stream_ledger(spark, base, work=work)
    land_shared(1)
    got = stream_ledger(spark, base, work=work)
    want = stream_ledger(spark, src, work=os.path.join(scratch, "once"))
    assert spark_rows(got) == spark_rows(want) != first

    # One more expense, which a friend paid, changes its owner's days around it and no other.
    one = (read_table(spark, src, "expense_payloads").where("deleted_at is null and group_id != 0")
           .orderBy("landed_seq").limit(1).withColumn("id", F.lit(-5).cast("long"))
           .withColumn("date", F.lit("2023-06-01T10:00:00Z")))
    owner = one.first()["owner_id"]
    one.coalesce(1).write.mode("append").parquet(table_path(base, "expense_payloads"))
    got = stream_ledger(spark, base, work=work)
    changes = spark.read.parquet(f"{work}/ledger-{WINDOW.start}-{WINDOW.as_of}/changes")
    renewed = changes.where(F.col("batch_id") == 3).select("owner_id", "date").collect()
    assert {r["owner_id"] for r in renewed} == {owner} and len(renewed) <= 36
    rebuilt = build_ledger(
        read_table(spark, base, "bank_txns").unionByName(spark.read.parquet(f"{work}/bank/appended")
                                                         .drop("batch_id")),
        read_table(spark, base, "shared_expenses").unionByName(
            spark.read.parquet(f"{work}/shared/appended").drop("batch_id")),
        WINDOW.start, WINDOW.as_of)
    assert spark_rows(got, rebuilt.columns) == spark_rows(rebuilt)
