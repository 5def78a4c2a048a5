"""Jobs that correct the trend for seasons and for reports that are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import trends
from blotter.operators.cleaning import CLEAN_ROWS_SQL, clean_records, sql_parse_time
from blotter.sources import tables


def seasonally_adjusted_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incidents per category without their seasonal swing, to tell whether they really rise."""
    return trends.seasonally_adjusted(clean_records(tables.read_incident_records(spark, source_dir)))


def expected_late_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many incidents of the latest days are still to be reported."""
    return trends.expected_late_reports(tables.read_incident_records(spark, source_dir), tables.read_incident_updates(spark, source_dir))


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
SEASONALLY_ADJUSTED_COUNTS_SQL = CLEAN_ROWS_SQL + """
, counts AS (SELECT upper(trim(category, ' ')) AS category, offense_month, count(*) AS n FROM periods
             WHERE crime_id IS NOT NULL AND category IS NOT NULL AND offense_month IS NOT NULL GROUP BY 1, 2)
, months AS (SELECT category, CAST(unnest(generate_series(min(offense_month), max(offense_month), INTERVAL 1 MONTH)) AS DATE) AS offense_month FROM counts GROUP BY 1)
, grid AS (SELECT category, offense_month, coalesce(n, 0) AS incidents FROM months LEFT JOIN counts USING (category, offense_month))
, trends AS (SELECT g.category, g.offense_month, g.incidents,
                    CASE WHEN count(*) = 13 THEN sum(o.incidents * CASE WHEN abs(date_diff('month', g.offense_month, o.offense_month)) = 6 THEN 0.5::DOUBLE ELSE 1 END) / 12 END AS trend
             FROM grid g JOIN grid o ON g.category = o.category AND abs(date_diff('month', g.offense_month, o.offense_month)) <= 6 GROUP BY 1, 2, 3)
, raw AS (SELECT category, month(offense_month) AS name, avg(incidents / trend) AS raw FROM trends WHERE trend > 0 GROUP BY 1, 2)
, level AS (SELECT category, avg(raw) AS level FROM raw GROUP BY 1 HAVING count(*) = 12)
SELECT t.category, offense_month, incidents, trend, raw / nullif(level, 0) AS seasonal_factor, incidents / nullif(raw / nullif(level, 0), 0) AS adjusted
FROM trends t LEFT JOIN raw r ON r.category = t.category AND r.name = month(offense_month) LEFT JOIN level l ON l.category = t.category"""

EXPECTED_LATE_REPORTS_SQL = f"""
WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS first, max(CAST(updated_at AS DATE)) AS last FROM incident_updates)
, firsts AS (SELECT DISTINCT ON (crime_id) CAST({sql_parse_time()} AS DATE) AS d, CAST(updated_at AS DATE) AS r FROM incident_updates u
             WHERE change_kind = 'upsert' AND NOT EXISTS (SELECT 1 FROM incident_records i WHERE i.crime_id = u.crime_id) ORDER BY crime_id, change_id)
, reports AS (SELECT d, r FROM firsts, span WHERE first <= d AND d <= r)
, steps AS (SELECT CAST(unnest(range(0, last - first)) AS INT) AS k FROM span)
, growth AS (SELECT k, coalesce(count(*) FILTER (WHERE r - d <= k + 1) / nullif(count(*) FILTER (WHERE r - d <= k), 0)::DOUBLE, 1) AS f
             FROM steps, span LEFT JOIN reports ON d <= last - k - 1 GROUP BY k)
, days AS (SELECT d, count(*) AS reported FROM reports GROUP BY d)
SELECT d AS offense_day, reported, reported * coalesce(product(f), 1) AS expected, reported * coalesce(product(f), 1) - reported AS still_missing
FROM days CROSS JOIN span LEFT JOIN growth ON k >= last - d GROUP BY d, reported"""
