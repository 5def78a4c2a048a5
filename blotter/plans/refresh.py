"""The daily full refresh and its stages, each runnable on its own.

    raw records -> clean -> gzip Parquet snapshot -> external table
                -> month-partitioned, category-clustered table
                -> counts per (type, month) -> published result table

Stages meet at lake versions and catalog tables, never at driver-side data. A
stage that is given no upstream output builds it from the source folder, so
every job can run alone. Each job returns a DataFrame over what it published.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions import parsing
from blotter.operators import counts
from blotter.operators.cleaning import CLEAN_ROWS_SQL, CLEAN_SNAPSHOT_SQL, clean_records
from blotter.operators.counts import DAILY_CTE_SQL, MONTHLY_CTE_SQL
from blotter.plans.lake import Lake
from blotter.plans.layouts import LAYOUTS, clustered_by_period, lay_out
from blotter.sources import tables

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
EXTERNAL = "incidents_external"
CURATED_MONTH = "incidents_by_month"
CURATED_DAY = "incidents_by_day"
MONTHLY_RESULT = "monthly_crime_type_counts"
DAILY_REPORT = "daily_report"


class CountCheckError(AssertionError):
    """Published counts do not add up to the snapshot's non-null crime ids."""


@dataclass
class Landed:
    """A landed snapshot version and the quality figures observed while writing it."""

    path: str
    metrics: dict = field(default_factory=dict)


# -- stage 1: land ---------------------------------------------------------------
def land_snapshot(lake: Lake, raw: DataFrame, strict: bool = False) -> Landed:
    """Clean raw records and write them as a new gzip Parquet snapshot version.

    Row, id and malformed-value counts are observed during the write itself,
    so profiling costs no second pass. In strict mode a malformed value fails
    the write before any table is repointed.
    """
    staged = raw.withColumns(
        {
            "_bad_offense_date": parsing.is_malformed_time("offense_date"),
            "_bad_coord1": parsing.is_malformed_coordinate("coord1"),
            "_bad_coord2": parsing.is_malformed_coordinate("coord2"),
        }
    )
    obs = Observation("snapshot_quality")
    observed = staged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count("crime_id").alias("non_null_ids"),
        F.count_if("_bad_offense_date").alias("malformed_offense_date"),
        F.count_if("_bad_coord1").alias("malformed_coord1"),
        F.count_if("_bad_coord2").alias("malformed_coord2"),
    )
    clean = clean_records(observed, strict=strict)
    path = lake.write_version(clean, SNAPSHOT, compression="gzip")
    metrics = dict(obs.get)
    log.info("landed snapshot %s: %s", path, metrics)
    return Landed(path, metrics)


def land_from_source(spark: SparkSession, source_dir: str, lake: Lake | None = None, strict: bool = False) -> Landed:
    return land_snapshot(lake or Lake(spark), tables.read_incident_records(spark, source_dir), strict)


def land_clean_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every raw record and land the gzip Parquet lake snapshot; return its rows."""
    landed = land_from_source(spark, source_dir)
    return tables.read_parquet_declared(spark, landed.path, schemas.CLEAN_SCHEMA)


def records_fingerprint(lake: Lake, source_dir: str) -> str:
    """Tells whether a published table still belongs to the raw snapshot of a folder."""
    return lake.fingerprint(tables.table_path(source_dir, "incident_records"))


# -- stage 2: external and curated tables -------------------------------------------
def register_external(lake: Lake, landed: Landed) -> str:
    """Name the landed snapshot as an external table; no data is copied."""
    return lake.register(EXTERNAL, landed.path, schemas.CLEAN_SCHEMA)


def build_curated(lake: Lake, source_table: str, period: str = "month", source: str | None = None) -> str:
    """Rebuild the period-partitioned, category-clustered copy of a clean table."""
    clean = lake.spark.table(source_table)
    laid = clustered_by_period(clean, period)
    name = CURATED_MONTH if period == "month" else CURATED_DAY
    return lake.publish(laid, name, partition_by=[f"offense_{period}"], source=source)


def _upstream_external(spark: SparkSession, source_dir: str, lake: Lake) -> tuple[Landed, str]:
    landed = land_from_source(spark, source_dir, lake)
    return landed, register_external(lake, landed)


def load_curated_month_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, register the external table and rebuild the month-partitioned table."""
    lake = Lake(spark)
    _, external = _upstream_external(spark, source_dir, lake)
    return spark.table(build_curated(lake, external, "month"))


def load_curated_day_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, register the external table and rebuild the day-partitioned variant."""
    lake = Lake(spark)
    _, external = _upstream_external(spark, source_dir, lake)
    return spark.table(build_curated(lake, external, "day"))


# -- stage 3: aggregate and publish ----------------------------------------------------
def monthly_counts_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a curated table by name through the declared eleven fields and count per month."""
    clean = tables.read_table_declared(spark, table, schemas.CLEAN_SCHEMA)
    return counts.monthly_type_counts(clean)


def publish_monthly(lake: Lake, curated_table: str, source: str | None = None) -> str:
    """Replace the published monthly result table with a fresh count."""
    return lake.publish(monthly_counts_from_table(lake.spark, curated_table), MONTHLY_RESULT, source=source)


def monthly_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count incidents per type and month from the curated table and overwrite the result."""
    lake = Lake(spark)
    source = records_fingerprint(lake, source_dir)
    _, external = _upstream_external(spark, source_dir, lake)
    curated = build_curated(lake, external, "month", source)
    return spark.table(publish_monthly(lake, curated, source))


def full_refresh(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily end-to-end refresh; every stage replaces its output only once written.

    Before it is published, the result is checked: its counts must sum to the
    snapshot's non-null crime ids, observed while the snapshot was written.
    """
    lake = lake or Lake(spark)
    source = records_fingerprint(lake, source_dir)
    landed, external = _upstream_external(spark, source_dir, lake)
    curated = build_curated(lake, external, "month", source)
    path = lake.write_version(monthly_counts_from_table(spark, curated), MONTHLY_RESULT)
    counts = spark.read.parquet(path)
    counted = counts.agg(F.coalesce(F.sum("monthly_crime_type_count"), F.lit(0))).first()[0]
    if counted != landed.metrics.get("non_null_ids"):
        raise CountCheckError(f"counted {counted} incidents, snapshot has {landed.metrics.get('non_null_ids')}")
    return spark.table(lake.register(MONTHLY_RESULT, path, counts.schema, source=source))


pipeline_full_refresh = full_refresh


# -- the daily variant and the report --------------------------------------------------
def daily_counts_from_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Daily counts over a landed snapshot read through the ten-field notebook schema."""
    clean = tables.read_parquet_declared(spark, snapshot_path, schemas.NOTEBOOK_SCHEMA)
    return counts.daily_type_counts(clean)


def daily_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count incidents per type and day over the landed snapshot, busiest days first."""
    landed = land_from_source(spark, source_dir)
    return counts.sort_daily_counts(daily_counts_from_snapshot(spark, landed.path))


def busiest_days_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first n type-days of the daily count in its order, numbered from 1."""
    landed = land_from_source(spark, source_dir)
    top = counts.limit_rows(daily_counts_from_snapshot(spark, landed.path), n, counts.daily_order())
    numbered = counts.with_position(top, counts.daily_order())
    return numbered.select("row_number", "agency_crimetype_id", "offense_day", "category", "daily_crimes")


def daily_report_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily counts under report column names as a new Parquet report folder."""
    lake = Lake(spark)
    landed = land_from_source(spark, source_dir, lake)
    report = daily_counts_from_snapshot(spark, landed.path).select(
        F.col("agency_crimetype_id").alias("report_type"),
        F.col("offense_day").alias("report_day"),
        F.col("category").alias("report_category"),
        F.col("daily_crimes").alias("incidents"),
    )
    path = lake.write_version(report, DAILY_REPORT)
    # The report's name now points at the new folder; the previous folder is no longer served.
    lake.register(DAILY_REPORT, path, report.schema)
    return spark.read.parquet(path)


# -- layouts compared ------------------------------------------------------------------
def table_layout_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four compared layouts and count per month on each, timing both apart.

    Timings are logged and kept in the table layout_timings; the result holds
    the counts of every layout, which must agree. As each layout holds all rows,
    their files are compressed with zstd.
    """
    lake = Lake(spark)
    _, external = _upstream_external(spark, source_dir, lake)
    clean = spark.table(external)
    results, timings = [], []
    for layout in LAYOUTS:
        laid, partition_by = lay_out(clean, layout)
        t0 = time.perf_counter()
        table = lake.publish(laid, f"layout_{layout}", partition_by=partition_by, compression="zstd")
        t1 = time.perf_counter()
        result = lake.publish(monthly_counts_from_table(spark, table), f"layout_{layout}_monthly")
        t2 = time.perf_counter()
        timings.append((layout, t1 - t0, t2 - t1))
        results.append(spark.table(result).select(F.lit(layout).alias("layout"), "*"))
    log.info("layout timings (layout, write s, query s): %s", timings)
    lake.publish(
        spark.createDataFrame(timings, "layout string, write_seconds double, query_seconds double"),
        "layout_timings",
    )
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out


# -- schema listing ----------------------------------------------------------------------
def scan_parquet_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the raw snapshot's columns as its files declare them, in file order."""
    schema = tables.read_parquet_inferred(spark, tables.table_path(source_dir, "incident_records")).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
LAND_CLEAN_SNAPSHOT_SQL = CLEAN_SNAPSHOT_SQL

CURATED_MONTH_TABLE_SQL = CLEAN_ROWS_SQL + "SELECT * EXCLUDE (offense_day) FROM periods"

CURATED_DAY_TABLE_SQL = CLEAN_ROWS_SQL + "SELECT * EXCLUDE (offense_month) FROM periods"

MONTHLY_TYPE_COUNTS_SQL = CLEAN_ROWS_SQL + MONTHLY_CTE_SQL + "SELECT * FROM monthly"

DAILY_TYPE_COUNTS_SQL = (
    CLEAN_ROWS_SQL
    + DAILY_CTE_SQL
    + "SELECT * FROM daily ORDER BY daily_crimes DESC, agency_crimetype_id ASC NULLS LAST, offense_day ASC NULLS LAST"
)

BUSIEST_DAYS_PREVIEW_SQL = (
    CLEAN_ROWS_SQL
    + DAILY_CTE_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY daily_crimes DESC, agency_crimetype_id ASC NULLS LAST,
                                      offense_day ASC NULLS LAST) AS INTEGER) AS row_number,
       agency_crimetype_id, offense_day, category, daily_crimes
FROM daily ORDER BY row_number LIMIT 20"""
)

DAILY_REPORT_SQL = (
    CLEAN_ROWS_SQL
    + DAILY_CTE_SQL
    + """SELECT agency_crimetype_id AS report_type, offense_day AS report_day,
       category AS report_category, daily_crimes AS incidents FROM daily"""
)

TABLE_LAYOUT_VARIANTS_SQL = (
    CLEAN_ROWS_SQL
    + MONTHLY_CTE_SQL
    + """SELECT l.layout, m.* FROM monthly m,
       (VALUES ('month_category'), ('category'), ('month'), ('none')) AS l(layout)"""
)
