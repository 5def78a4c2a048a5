"""Patterns in the incident rows: sprees, near-duplicate reports, hotspots, forecasts, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import models, sequences
from blotter.operators.cleaning import CLEAN_ROWS_SQL, clean_records
from blotter.plans.lake import Lake
from blotter.plans.reports import monthly_from_source
from blotter.sources import tables


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_records(tables.read_incident_records(spark, source_dir))


def repeat_location_sprees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of three or more incidents at one address, each within a day of the last."""
    return sequences.repeat_location_sprees(_clean(spark, source_dir))


def near_duplicate_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of crime ids that likely report the same event."""
    Lake(spark).checkpoint_dir()
    return sequences.near_duplicate_reports(_clean(spark, source_dir))


def hotspot_clusters(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """k hotspot centres of incident coordinates for patrol planning."""
    Lake(spark).checkpoint_dir()
    return models.hotspot_clusters(_clean(spark, source_dir), k)


def forecast_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next twelve months of incident totals per category label."""
    return models.forecast_monthly_counts(monthly_from_source(spark, source_dir))


def impute_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """A predicted category for every snapshot row without one."""
    return models.impute_missing_category(_clean(spark, source_dir))


# -- the same result in DuckDB SQL over the raw tables -----------------------------------
REPEAT_LOCATION_SPREES_SQL = CLEAN_ROWS_SQL + """
, rows AS (
  SELECT masked_address, offense_date_datetime AS ts, agency_crimetype_id FROM clean
  WHERE masked_address IS NOT NULL AND offense_date_datetime IS NOT NULL AND crime_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 24 HOUR THEN 1 ELSE 0 END AS s
  FROM rows WINDOW w AS (PARTITION BY masked_address ORDER BY ts)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY masked_address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS spree FROM marked
)
SELECT masked_address, min(ts) AS spree_start, max(ts) AS spree_end, count(*) AS incidents,
       count(DISTINCT agency_crimetype_id) AS types
FROM numbered GROUP BY masked_address, spree HAVING count(*) >= 3"""
