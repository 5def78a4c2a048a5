"""Dashboard and trend reports, each computed from the monthly counts of a source.

Reports read the published monthly result if a refresh computed it from the same, unchanged
source. Otherwise the counts are derived from the source's clean rows in the same plan.
monthly_counts_for_range reads the curated month-partitioned table, so its month filter prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import reports
from blotter.operators.cleaning import CLEAN_ROWS_SQL, clean_records
from blotter.operators.counts import MONTHLY_CTE_SQL, monthly_type_counts, type_period_counts
from blotter.plans import refresh
from blotter.plans.lake import Lake
from blotter.sources import tables


def monthly_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly type counts of a source folder: the published ones if they belong to it, else computed here."""
    lake = Lake(spark)
    published = lake.published_from(refresh.MONTHLY_RESULT, refresh.records_fingerprint(lake, source_dir))
    if published is not None:
        return published
    return monthly_type_counts(clean_records(tables.read_incident_records(spark, source_dir)))


def report_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many incidents have been reported in total."""
    return reports.report_total(monthly_from_source(spark, source_dir))


def report_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident count and share of the total per category label."""
    return reports.report_category_share(monthly_from_source(spark, source_dir))


def report_monthly_trend(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """Monthly incident totals within one year."""
    return reports.report_monthly_trend(monthly_from_source(spark, source_dir), year)


def report_top_types(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k incident types with the highest volume."""
    return reports.report_top_types(monthly_from_source(spark, source_dir), k)


def top_types_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k highest-volume types of each year."""
    return reports.top_types_per_year(monthly_from_source(spark, source_dir), k)


def top_types_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k highest-volume types within each category label."""
    return reports.top_types_per_category(monthly_from_source(spark, source_dir), k)


def seasonal_peak_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest month of every year and whether it falls in summer."""
    return reports.seasonal_peak_by_year(monthly_from_source(spark, source_dir))


def monthly_rank_within_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's rank among the months of its year."""
    return reports.monthly_rank_within_year(monthly_from_source(spark, source_dir))


def yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident totals and active types per year."""
    return reports.yearly_totals(monthly_from_source(spark, source_dir))


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category label shares within each year."""
    return reports.category_share_by_year(monthly_from_source(spark, source_dir))


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label's yearly total against the year before."""
    return reports.category_year_over_year(monthly_from_source(spark, source_dir))


def monthly_counts_vs_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals next to sworn staffing, per hundred officers."""
    return reports.monthly_counts_vs_staffing(
        monthly_from_source(spark, source_dir), tables.read_staffing(spark, source_dir)
    )


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every dashboard figure as one table, from the published counts; they are published first if need be."""
    lake = Lake(spark)
    monthly = lake.published_from(refresh.MONTHLY_RESULT, refresh.records_fingerprint(lake, source_dir))
    if monthly is None:
        monthly = refresh.monthly_type_counts_job(spark, source_dir)
    return spark.table(lake.publish(reports.dashboard_figures(monthly), "dashboard"))


def monthly_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each type's share of its month's incidents."""
    return reports.monthly_type_share(monthly_from_source(spark, source_dir))


def counts_for_range(curated: DataFrame, start_month: dt.date, end_month: dt.date) -> DataFrame:
    """Monthly type counts of the curated rows in [start_month, end_month].

    The filter is on the partition column, so only those month folders are read.
    """
    rows = curated.where(F.col("offense_month").between(F.lit(start_month), F.lit(end_month)))
    counted = type_period_counts(rows, "agency_crimetype_id", "offense_month", "category", "crime_id")
    return counted.select(
        F.col("agency_crimetype_id").alias("crime_type"),
        "offense_month",
        F.col("category").alias("crime_type_category"),
        F.col("_n").alias("monthly_crime_type_count"),
    )


def monthly_counts_for_range(
    spark: SparkSession,
    source_dir: str,
    start_month: dt.date = dt.date(2022, 1, 1),
    end_month: dt.date = dt.date(2022, 12, 1),
) -> DataFrame:
    """Published monthly type counts for a range of months, reading only those partitions."""
    lake = Lake(spark)
    source = refresh.records_fingerprint(lake, source_dir)
    curated = lake.published_from(refresh.CURATED_MONTH, source)
    if curated is None:
        landed = refresh.land_from_source(spark, source_dir, lake)
        curated = spark.table(refresh.build_curated(lake, refresh.register_external(lake, landed), "month", source))
    return counts_for_range(curated, start_month, end_month)


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
_M = CLEAN_ROWS_SQL + MONTHLY_CTE_SQL
_C = "monthly_crime_type_count"

REPORT_TOTAL_SQL = _M + f"SELECT CAST(coalesce(sum({_C}), 0) AS BIGINT) AS total_incidents FROM monthly"

REPORT_CATEGORY_SHARE_SQL = _M + f"""
SELECT crime_type_category, CAST(sum({_C}) AS BIGINT) AS total,
       CASE WHEN sum(sum({_C})) OVER () = 0 THEN NULL
            ELSE CAST(sum({_C}) AS DOUBLE) / sum(sum({_C})) OVER () END AS share
FROM monthly GROUP BY 1"""

REPORT_MONTHLY_TREND_SQL = _M + f"""
SELECT offense_month, CAST(sum({_C}) AS BIGINT) AS total FROM monthly
WHERE year(offense_month) = 2022 GROUP BY 1"""

REPORT_TOP_TYPES_SQL = _M + f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, crime_type ASC NULLS LAST) AS INTEGER) AS rank, crime_type, total
FROM (SELECT crime_type, CAST(sum({_C}) AS BIGINT) AS total FROM monthly GROUP BY 1)
QUALIFY rank <= 10"""

TOP_TYPES_PER_YEAR_SQL = _M + f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total DESC, crime_type ASC NULLS LAST) AS INTEGER) AS rank,
       crime_type, total
FROM (SELECT CAST(year(offense_month) AS INTEGER) AS year, crime_type, CAST(sum({_C}) AS BIGINT) AS total
      FROM monthly WHERE offense_month IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 5"""

TOP_TYPES_PER_CATEGORY_SQL = _M + f"""
SELECT crime_type_category,
       CAST(row_number() OVER (PARTITION BY crime_type_category ORDER BY total DESC, crime_type ASC NULLS LAST) AS INTEGER) AS rank,
       crime_type, total
FROM (SELECT crime_type_category, crime_type, CAST(sum({_C}) AS BIGINT) AS total FROM monthly GROUP BY 1, 2)
QUALIFY rank <= 3"""

_MONTH_TOTALS = f""", totals AS (
  SELECT CAST(year(offense_month) AS INTEGER) AS year, offense_month, CAST(sum({_C}) AS BIGINT) AS total
  FROM monthly WHERE offense_month IS NOT NULL GROUP BY 1, 2
)
"""

SEASONAL_PEAK_BY_YEAR_SQL = _M + _MONTH_TOTALS + """
SELECT year, offense_month AS peak_month, total AS peak_total,
       CAST(sum(total) OVER (PARTITION BY year) AS BIGINT) AS year_total,
       month(offense_month) IN (6, 7, 8) AS summer_peak
FROM totals
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, offense_month ASC) = 1"""

MONTHLY_RANK_WITHIN_YEAR_SQL = _M + _MONTH_TOTALS + """
SELECT offense_month, total,
       CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank_in_year,
       CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS months_in_year
FROM totals"""

YEARLY_TOTALS_SQL = _M + f"""
SELECT year, CAST(sum(total) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE crime_type IS NOT NULL AND total > 0) AS BIGINT) AS active_types
FROM (SELECT CAST(year(offense_month) AS INTEGER) AS year, crime_type, sum({_C}) AS total FROM monthly GROUP BY 1, 2)
GROUP BY 1"""

_LABEL_YEAR = f""", label_year AS (
  SELECT CAST(year(offense_month) AS INTEGER) AS year, crime_type_category, CAST(sum({_C}) AS BIGINT) AS total
  FROM monthly WHERE offense_month IS NOT NULL GROUP BY 1, 2
)
"""

CATEGORY_SHARE_BY_YEAR_SQL = _M + _LABEL_YEAR + """
SELECT year, crime_type_category, total,
       CASE WHEN sum(total) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY year) END AS share
FROM label_year"""

CATEGORY_YEAR_OVER_YEAR_SQL = _M + _LABEL_YEAR + """
SELECT a.crime_type_category, a.year, a.total, CAST(coalesce(b.total, 0) AS BIGINT) AS prev_total,
       CASE WHEN coalesce(b.total, 0) = 0 THEN NULL
            ELSE CAST(a.total - b.total AS DOUBLE) / b.total END AS change_ratio
FROM label_year a LEFT JOIN label_year b
  ON a.crime_type_category IS NOT DISTINCT FROM b.crime_type_category AND b.year = a.year - 1"""

MONTHLY_COUNTS_VS_STAFFING_SQL = _M + f"""
SELECT s.month, CAST(coalesce(t.total, 0) AS BIGINT) AS incidents, s.sworn_officers,
       CASE WHEN s.sworn_officers IS NULL OR s.sworn_officers = 0 THEN NULL
            ELSE coalesce(t.total, 0) * 100.0 / s.sworn_officers END AS incidents_per_100_officers
FROM staffing_monthly s
LEFT JOIN (SELECT offense_month, sum({_C}) AS total FROM monthly GROUP BY 1) t ON t.offense_month = s.month"""

MONTHLY_COUNTS_FOR_RANGE_SQL = _M + """
SELECT * FROM monthly WHERE offense_month BETWEEN DATE '2022-01-01' AND DATE '2022-12-01'"""

MONTHLY_TYPE_SHARE_SQL = _M + f"""
SELECT crime_type, offense_month, {_C},
       CASE WHEN sum({_C}) OVER (PARTITION BY offense_month) = 0 THEN NULL
            ELSE CAST({_C} AS DOUBLE) / sum({_C}) OVER (PARTITION BY offense_month) END AS share
FROM monthly WHERE offense_month IS NOT NULL"""

DASHBOARD_REFRESH_SQL = _M + f"""
, figures AS (
  SELECT 'total' AS figure, CAST(NULL AS VARCHAR) AS label, coalesce(sum({_C}), 0) AS n FROM monthly
  UNION ALL SELECT 'category', crime_type_category, sum({_C}) FROM monthly GROUP BY 2
  UNION ALL SELECT 'type', crime_type, sum({_C}) FROM monthly GROUP BY 2
  UNION ALL SELECT 'month', strftime(offense_month, '%Y-%m'), sum({_C}) FROM monthly GROUP BY 2
)
SELECT figure, label, CAST(n AS BIGINT) AS incidents,
       CAST(n AS DOUBLE) / nullif((SELECT n FROM figures WHERE figure = 'total'), 0) AS share FROM figures"""
