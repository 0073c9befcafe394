"""Reading corpus tables and cutting lineage, shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.session import ensure_checkpoint_dir
from pursefit.sources.tables import table_path


def corpus_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Scan only ``columns`` of table ``name`` (all when none are given)."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def free_names(df: DataFrame, count: int) -> list[str]:
    """Column names that ``df`` does not have."""
    longest = max(map(len, df.columns))
    return [f"{'_' * longest}{i}" for i in range(count)]


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps that read it more than once neither repeat the work nor
    depend on the executors that did it.  The shuffle files behind it have
    served then and go at once, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A frame takes the setting when it is made.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def numbered(df: DataFrame, group: str, key: list[str], name: str,
             blocks: int = 4096) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``.

    A group is numbered in ``blocks`` parts, dealt by a hash of ``key``; each
    part starts where the parts before it end.  So no task sorts a whole
    group, however large it is.  ``df`` is read twice, and ``group`` must not
    be null.  Rows equal in ``key`` are numbered one after the other.
    """
    part = F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int")
    rows = df.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
              .select(group, "_part",
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*key))
    return (rows.withColumn("_inside", inside)
            .join(starts, [group, "_part"])
            .withColumn(name, F.col("_start") + F.col("_inside") - 1)
            .drop("_part", "_inside", "_start"))
