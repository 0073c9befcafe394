"""Continuous ingest of landed bank pages, shared expenses, activities and
wearable payloads into their stored tables."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pursefit import schemas
from pursefit.plans.ingest import (
    WEARABLES, Source, activity_source, bank_source, shared_source,
)
from pursefit.session import run_folder
from pursefit.sources.tables import read_table, table_path
from pursefit.streaming.storage import read_batches, stream_location, write_batch


def landed_stream(spark: SparkSession, location: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Landed payload files as a stream, with their declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_location(location))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def each_new_row(landed: DataFrame, source: Source, checkpoint: str,
                 use: Callable[[DataFrame, int], None], stored: DataFrame | None = None) -> None:
    """Call ``use`` with the rows of each micro-batch whose key was never seen before.

    The state store counts how often each key has come, the keys of the
    ``stored`` stream included, which is read in the first batch.  A key is
    new if all of that happened in this very batch.  So a batch looks up its
    own keys and nothing else, however much is stored, and one that is
    replayed after a failure starts from the counts before it.

    Takes in everything landed so far, then stops.
    """
    keys = source.keys
    seen = source.rows(landed).select(*keys)
    if stored is not None:
        seen = seen.unionByName(stored.select(*keys))
    counts = seen.groupBy(*keys).agg(F.count("*").alias("times"))
    both = landed.select(F.struct("*").alias("landed")).unionByName(
        counts.select(F.struct("*").alias("seen")), allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = source.rows(batch.where("landed is not null").select("landed.*"))
            times = batch.where("seen is not null").select("seen.*")
            first = source.first_of(rows, times="times")
            new = first.join(times, null_safe(first, times, [*keys, "times"]), "left_semi")
            use(new.drop("times"), batch_id)
        finally:
            batch.unpersist()

    spark = landed.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        (both.writeStream.outputMode("update").foreachBatch(step)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
         .awaitTermination())
    finally:
        spark.conf.set(STATE_STORE, before)


def _append_job(spark: SparkSession, base: str, landed: str, stored: str | None,
                schema: StructType, source: Source, work: str,
                files_per_batch: int | None) -> DataFrame:
    """Append the new rows of each batch below ``work``; returns all rows appended."""
    out = f"{work}/appended"
    each_new_row(
        landed_stream(spark, table_path(base, landed), schemas.ALL_TABLES[landed], files_per_batch),
        source, f"{work}/checkpoint",
        lambda rows, batch_id: write_batch(source.finish(rows).select(*schema.names), out, batch_id),
        stored and landed_stream(spark, table_path(base, stored), schemas.ALL_TABLES[stored]))
    return read_batches(spark, out, schema).select(*schema.names)


def _schema_of(columns: Sequence[str], table: StructType) -> StructType:
    types = {f.name: f for f in table.fields}
    return StructType([types[c] for c in columns])


BANK_OUT = _schema_of(schemas.BANK_COLUMNS, schemas.BANK_TXNS)
SHARED_OUT = _schema_of(schemas.SHARED_COLUMNS, schemas.SHARED_EXPENSES)
ACTIVITY_OUT = _schema_of(schemas.ACTIVITY_COLUMNS, schemas.ACTIVITIES)


def stream_ingest_bank(spark: SparkSession, base: str, work: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append landed bank transactions the stored table does not hold, one
    micro-batch at a time; returns every row appended."""
    return _append_job(spark, base, "bank_pages", "bank_txns", BANK_OUT,
                       bank_source(read_table(spark, base, "category_rules")),
                       work or run_folder(spark, "stream-bank"), files_per_batch)


def stream_ingest_shared_expenses(spark: SparkSession, base: str, work: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    source = shared_source(read_table(spark, base, "expense_groups"),
                           read_table(spark, base, "category_rules"))
    return _append_job(spark, base, "expense_payloads", "shared_expenses", SHARED_OUT, source,
                       work or run_folder(spark, "stream-shared"), files_per_batch)


def stream_ingest_activities(spark: SparkSession, base: str, work: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    return _append_job(spark, base, "activity_payloads", "activities", ACTIVITY_OUT,
                       activity_source(), work or run_folder(spark, "stream-activities"),
                       files_per_batch)


def stream_ingest_wearables(spark: SparkSession, base: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append wearable rows whose content id is not yet stored, one stored
    table per source (the stored tables start empty).  Returns one long
    table ``(owner_id, table_name, id, date)``."""
    work = work or run_folder(spark, "stream-wearables")
    names = {"heart_payloads": F.lit("heart"), "sleep_payloads": F.lit("sleep"),
             "metric_payloads": F.col("metric")}
    parts = [_append_job(spark, base, landed, None, schema, source, f"{work}/{landed}",
                         files_per_batch)
             .select("owner_id", names[landed].alias("table_name"), "id", "date")
             for landed, (schema, source) in WEARABLES.items()]
    return functools.reduce(DataFrame.unionByName, parts)
