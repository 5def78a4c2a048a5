"""Parquet readers with declared schemas.

A declared column that a file lacks would silently read as null, so every
declared read first compares the declared names with the names the files
carry and fails on a missing one. Reading through a declared schema also keeps
the scan's ReadSchema to the declared columns, and Catalyst prunes it further
to what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from the data being read."""


def table_path(source_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_columns(available: list[str], schema: T.StructType, what: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in set(available)]
    if missing:
        raise MissingColumnError(f"{what} lacks declared columns: {', '.join(missing)}")


def read_parquet_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema its files declare (footers only, no data scan)."""
    return spark.read.parquet(path)


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet through a declared schema; fails if a declared column is missing."""
    check_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table_declared(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A catalog table through a declared schema: names checked, values cast."""
    df = spark.table(table)
    check_columns(df.columns, schema, table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_incident_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw snapshot, every field as the service sends it."""
    return read_parquet_declared(spark, table_path(source_dir, "incident_records"), schemas.RAW_RECORD_SCHEMA)


def read_incident_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed: one full record image per delivered change."""
    return read_parquet_declared(spark, table_path(source_dir, "incident_updates"), schemas.UPDATES_SCHEMA)


def read_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded HTTP responses of one paged export run."""
    return read_parquet_declared(spark, table_path(source_dir, "api_pages"), schemas.API_PAGES_SCHEMA)


def read_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly police staffing figures."""
    return read_parquet_declared(spark, table_path(source_dir, "staffing_monthly"), schemas.STAFFING_SCHEMA)
