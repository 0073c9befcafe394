"""Batch-keyed Parquet tables used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pursefit.operators.merge import last_per_key
from pursefit.sources.tables import read_parquet_or_none

BATCH = "batch_id"


def stream_location(path: str) -> str:
    """A file-stream location for a landed table: a glob matching exactly
    ``path``, which works whether the table is one file or a landing folder
    of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all when ``before`` is None); an
    empty table with ``schema`` when nothing has been written yet."""
    full = with_batch(schema)
    df = read_parquet_or_none(spark, path, full)
    if df is None:
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df


def write_batch(df: DataFrame, path: str, batch_id: int, also_by: Sequence[str] = ()) -> None:
    """Write one batch's rows to its own partition, replacing any earlier
    attempt of the same batch; ``also_by`` columns part it further."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *also_by).parquet(path))


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current state of an updatable table kept as a change log: the
    row of the latest batch per key."""
    return last_per_key(changes, list(keys), [BATCH]).drop(BATCH)


SNAPSHOT = "upto"


def compact(spark: SparkSession, changes: str, schema: StructType,
            keys: Sequence[str], snapshots: str) -> int | None:
    """Write the current rows of a change log, up to its newest batch, as a
    snapshot below ``snapshots``; returns that batch id (None when the log is
    empty).  Readers then need only the snapshot and later batches."""
    log = read_batches(spark, changes, schema)
    last = log.agg(F.max(BATCH).alias("last")).first()["last"]
    if last is None:
        return None
    base = read_current(spark, changes, schema, keys, snapshots, upto=last)
    (base.withColumn(SNAPSHOT, F.lit(last).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SNAPSHOT).parquet(snapshots))
    return last


def read_current(spark: SparkSession, changes: str, schema: StructType,
                 keys: Sequence[str], snapshots: str, upto: int | None = None) -> DataFrame:
    """The current table: the newest snapshot plus the batches after it,
    newest row per key (batches up to ``upto`` only, when given)."""
    snaps = read_parquet_or_none(
        spark, snapshots, StructType(list(schema.fields) + [StructField(SNAPSHOT, LongType())]))
    log = read_batches(spark, changes, schema)
    if upto is not None:
        log = log.where(F.col(BATCH) <= F.lit(upto))
    if snaps is not None:
        newest = snaps.agg(F.max(SNAPSHOT).alias("n")).first()["n"]
        if newest is not None and (upto is None or newest <= upto):
            snap = (snaps.where(F.col(SNAPSHOT) == F.lit(newest)).drop(SNAPSHOT)
                    .withColumn(BATCH, F.lit(newest).cast("long")))
            log = snap.unionByName(log.where(F.col(BATCH) > F.lit(newest)))
    return current_rows(log, keys)
