"""The building blocks on their own: each operator run over a source's whole snapshot.

These jobs expose single operators (a read, a projection, a conversion, an
aggregate, a sort) so each can be checked and timed in isolation; the
refresh jobs compose the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions import parsing
from blotter.operators import cleaning, counts
from blotter.operators.cleaning import CLEAN_ROWS_SQL, sql_clean_city, sql_clean_coordinate, sql_parse_time
from blotter.operators.counts import DAILY_CTE_SQL, MONTHLY_CTE_SQL
from blotter.plans import refresh
from blotter.plans.lake import Lake
from blotter.sources import paged_api, tables

JSON_RECORDS = "json_records"


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_incident_records(spark, source_dir)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_records(_raw(spark, source_dir))


def scan_json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw records as JSON lines (null fields absent) and read them back declared."""
    lake = Lake(spark)
    path = lake.new_version_path(JSON_RECORDS)
    _raw(spark, source_dir).write.mode("errorifexists").json(path)
    return paged_api.records_from_json(spark, path)


def scan_parquet_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed snapshot read through the ten-field notebook schema (no location)."""
    landed = refresh.land_from_source(spark, source_dir)
    return tables.read_parquet_declared(spark, landed.path, schemas.NOTEBOOK_SCHEMA)


def table_external(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the snapshot and read it through the external table named over it."""
    lake = Lake(spark)
    return spark.table(refresh.register_external(lake, refresh.land_from_source(spark, source_dir, lake)))


def scan_table_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the curated table and read it by name through the declared eleven fields."""
    lake = Lake(spark)
    landed = refresh.land_from_source(spark, source_dir, lake)
    curated = refresh.build_curated(lake, refresh.register_external(lake, landed), "month")
    return tables.read_table_declared(spark, curated, schemas.CLEAN_SCHEMA)


def sql_temp_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly type counts written as SQL over a temporary view of the clean rows."""
    clean = cleaning.with_offense_periods(_clean(spark, source_dir), month=False)
    return counts.sql_temp_view(spark, clean, "incidents", counts.MONTHLY_COUNTS_VIEW_SQL.format(view="incidents"))


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four columns the monthly count reads, the type renamed to crime_type."""
    return cleaning.project_columns(
        _clean(spark, source_dir),
        ["crime_id", "agency_crimetype_id", "category", "offense_date_datetime"],
        agency_crimetype_id="crime_type",
    )


def normalize_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row's raw city next to its whole-value-mapped city."""
    return _raw(spark, source_dir).select(
        "crime_id", F.col("city").alias("raw_city"), parsing.normalize_values("city").alias("city")
    )


def clean_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean rows, computed and not landed."""
    return _clean(spark, source_dir)


def monthly_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per type and month over the clean rows, not published."""
    return counts.monthly_type_counts(_clean(spark, source_dir))


def daily_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per type and day over the clean rows, in no particular order."""
    return counts.daily_type_counts(_clean(spark, source_dir))


def agg_representative(spark: SparkSession, source_dir: str) -> DataFrame:
    """The least non-null category of each type."""
    return _raw(spark, source_dir).groupBy("agency_crimetype_id").agg(counts.agg_representative("category").alias("category"))


def agg_count_non_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type: non-null crime ids and all rows, repeats included."""
    return _raw(spark, source_dir).groupBy("agency_crimetype_id").agg(
        counts.agg_count_non_null("crime_id").alias("non_null_ids"), F.count(F.lit(1)).alias("rows")
    )


def sort_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts in one global order, busiest first."""
    return counts.sort_daily_counts(counts.daily_type_counts(_clean(spark, source_dir)))


def limit_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first n daily counts of the global order (a top-n, not a full sort)."""
    return counts.limit_rows(counts.daily_type_counts(_clean(spark, source_dir)), n, counts.daily_order())


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every offense text next to its parsed time."""
    return _raw(spark, source_dir).select(
        "offense_date", parsing.parse_timestamp("offense_date").alias("offense_date_datetime")
    )


def cast_double(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every coordinate text next to its double value."""
    return _raw(spark, source_dir).select(
        F.col("coord1").alias("coord1_text"),
        parsing.cast_double("coord1").alias("coord1"),
        F.col("coord2").alias("coord2_text"),
        parsing.cast_double("coord2").alias("coord2"),
    )


def extract_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parsed offense time next to its calendar day."""
    return _clean(spark, source_dir).select(
        "offense_date_datetime", parsing.extract_day("offense_date_datetime").alias("offense_day")
    )


def truncate_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parsed offense time next to the first day of its month."""
    return _clean(spark, source_dir).select(
        "offense_date_datetime", parsing.truncate_month("offense_date_datetime").alias("offense_month")
    )


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
SCAN_JSON_RECORDS_SQL = "SELECT * FROM incident_records"

SCAN_PARQUET_SCHEMA_SQL = CLEAN_ROWS_SQL + "SELECT * EXCLUDE (location) FROM clean"

CLEAN_RECORDS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

PROJECT_COLUMNS_SQL = CLEAN_ROWS_SQL + """
SELECT crime_id, agency_crimetype_id AS crime_type, category, offense_date_datetime FROM clean"""

NORMALIZE_VALUES_SQL = f"SELECT crime_id, city AS raw_city, {sql_clean_city()} AS city FROM incident_records"

MONTHLY_COUNTS_SQL = CLEAN_ROWS_SQL + MONTHLY_CTE_SQL + "SELECT * FROM monthly"

DAILY_COUNTS_SQL = CLEAN_ROWS_SQL + DAILY_CTE_SQL + "SELECT * FROM daily"

AGG_REPRESENTATIVE_SQL = "SELECT agency_crimetype_id, min(category) AS category FROM incident_records GROUP BY 1"

AGG_COUNT_NON_NULL_SQL = """
SELECT agency_crimetype_id, count(crime_id) AS non_null_ids, count(*) AS rows FROM incident_records GROUP BY 1"""

SORTED_DAILY_COUNTS_SQL = CLEAN_ROWS_SQL + DAILY_CTE_SQL + """
SELECT * FROM daily ORDER BY daily_crimes DESC, agency_crimetype_id ASC NULLS LAST, offense_day ASC NULLS LAST"""

LIMITED_DAILY_COUNTS_SQL = SORTED_DAILY_COUNTS_SQL + " LIMIT 20"

PARSE_TIMESTAMP_SQL = f"SELECT offense_date, {sql_parse_time()} AS offense_date_datetime FROM incident_records"

CAST_DOUBLE_SQL = f"""
SELECT coord1 AS coord1_text, {sql_clean_coordinate('coord1')} AS coord1,
       coord2 AS coord2_text, {sql_clean_coordinate('coord2')} AS coord2
FROM incident_records"""

EXTRACT_DAY_SQL = CLEAN_ROWS_SQL + "SELECT offense_date_datetime, offense_day FROM periods"

TRUNCATE_MONTH_SQL = CLEAN_ROWS_SQL + "SELECT offense_date_datetime, offense_month FROM periods"
