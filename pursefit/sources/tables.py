"""Scanning, conforming and writing tables.

Stored and landed tables are Parquet files named ``<name>.parquet`` under a
base folder, or folders of Parquet parts.  Reads always pass the declared
schema, so a file whose columns do not fit fails loudly instead of being
re-inferred, and the scan prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, MapType, StringType, StructField, StructType,
)

from pursefit import schemas


# CSV settings for exact round trips: text keeps its leading and trailing
# spaces and line breaks, and an empty text stays distinct from null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan table ``name`` with its declared schema."""
    schema = schema or schemas.ALL_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base, name))


def read_parquet_or_none(spark: SparkSession, path: str,
                        schema: StructType) -> DataFrame | None:
    """Scan ``path`` with ``schema``; None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a headed CSV written by :func:`write_csv`, typed by ``schema``.

    Array and struct columns were written as JSON text and are parsed back.
    """
    text_schema = StructType([
        StructField(f.name, StringType(), True)
        if isinstance(f.dataType, (ArrayType, StructType, MapType)) else f
        for f in schema.fields
    ])
    df = spark.read.schema(text_schema).options(**CSV_OPTIONS).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the declared types and keep only declared columns, in order.

    With ANSI mode on, a value that does not fit its type raises, as a
    conformance check should.  A missing column raises as well.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def conform_columns(df: DataFrame, columns: Iterable[str],
                    schema: StructType) -> DataFrame:
    """Cast ``columns`` to their types in ``schema``, in the given order."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def json_text_columns(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, so the table fits a flat CSV file."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, file_rows: int = 0) -> None:
    """Write a headed CSV table with arrays as JSON text, ``file_rows`` a file (0: no limit)."""
    (json_text_columns(df).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("maxRecordsPerFile", file_rows).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
