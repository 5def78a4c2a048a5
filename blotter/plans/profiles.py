"""Profiles, data-quality checks and sketches of a source's incident records.

Each job reads the raw snapshot through its declared schema, cleans it in
the same plan where it needs clean rows, and returns the profile. The
quarantine job also writes its rows as a lake table for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import profiles, quality, sketches
from blotter.operators.cleaning import (
    CLEAN_ROWS_SQL,
    clean_records,
    sql_clean_city,
    sql_clean_coordinate,
    sql_parse_time,
)
from blotter.plans.lake import Lake
from blotter.schemas import RAW_RECORD_FIELDS
from blotter.schemas import LOCATION_TYPE
from blotter.sources import tables

QUARANTINE = "quarantine"


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_incident_records(spark, source_dir)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_records(_raw(spark, source_dir))


def hour_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents by weekday and hour of the offense."""
    return profiles.hour_weekday_profile(_clean(spark, source_dir))


def type_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last offense time per type."""
    return profiles.type_first_last_seen(_clean(spark, source_dir))


def new_types_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which types first appear."""
    return profiles.new_types_by_month(_clean(spark, source_dir))


def category_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per raw category and month."""
    return profiles.category_monthly_counts(_clean(spark, source_dir))


def city_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per cleaned city and month."""
    return profiles.city_monthly_counts(_clean(spark, source_dir))


def city_normalized_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per cleaned city and the raw spellings collapsed into it."""
    return profiles.city_normalized_counts(_raw(spark, source_dir))


def distinct_id_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly type counts of distinct crime ids next to the published counts."""
    return profiles.distinct_id_monthly_counts(_clean(spark, source_dir))


def address_repeat_top(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k block addresses with the most incidents."""
    return profiles.address_repeat_top(_clean(spark, source_dir), k)


def geo_hotspot_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per 0.01-degree map cell."""
    return profiles.geo_hotspot_cells(_raw(spark, source_dir))


def coordinate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per coordinate status."""
    return profiles.coordinate_quality(_raw(spark, source_dir))


def rolling_category_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily incidents per category with a trailing 28-day mean."""
    return profiles.rolling_category_average(_clean(spark, source_dir))


def daily_count_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category-days far above the four weeks before."""
    return profiles.daily_count_anomalies(_clean(spark, source_dir))


def dense_category_month_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled incidents per category and month."""
    return profiles.dense_category_month_grid(_clean(spark, source_dir))


def validate_raw_records(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Per column: rows, nulls and unconvertible values; strict runs fail on any."""
    return quality.validate_raw_records(_raw(spark, source_dir), strict)


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write raw records with unconvertible fields to the quarantine table and return them."""
    lake = Lake(spark)
    rows = quality.quarantine_rows(_raw(spark, source_dir))
    return spark.table(lake.publish(rows, QUARANTINE))


def quarantine_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed records per offense month, as number and share."""
    return quality.quarantine_trend(_raw(spark, source_dir))


def quarantine_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every record that arrived malformed.

    The quarantine table then holds malformed rows and changes of open records and of rows without an id.
    """
    lake = Lake(spark)
    raw, updates = _raw(spark, source_dir), tables.read_incident_updates(spark, source_dir)
    report = spark.read.parquet(lake.write_version(quality.quarantine_followup(raw, updates), "quarantine_followup"))
    upserts = updates.where("change_kind = 'upsert'").dropDuplicates(["change_id"])
    changed = quality.quarantine_rows(upserts.withColumn("location", F.lit(None).cast(LOCATION_TYPE)))
    closed = report.where("status <> 'open'").select("crime_id")
    lake.publish(quality.quarantine_rows(raw).unionByName(changed).join(closed, "crime_id", "left_anti"), QUARANTINE)
    return report


def duplicate_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records delivered more than once."""
    return quality.duplicate_records(_raw(spark, source_dir))


def conflicting_crime_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crime ids carried with differing contents."""
    return quality.conflicting_crime_ids(_raw(spark, source_dir))


def type_category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types carrying more than one category."""
    return quality.type_category_conflicts(_raw(spark, source_dir))


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category labels differing only by case or surrounding white space."""
    return quality.category_spelling_variants(_raw(spark, source_dir))


def approx_distinct_types_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct types per month."""
    return sketches.approx_distinct_types_per_month(_clean(spark, source_dir))


def approx_distinct_addresses_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct addresses per category."""
    return sketches.approx_distinct_addresses_per_category(_clean(spark, source_dir))


def approx_daily_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per type."""
    return sketches.approx_daily_count_quantiles(_clean(spark, source_dir))


def approx_heavy_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with at least half a percent of all incidents, in one bounded-memory pass."""
    return sketches.approx_heavy_addresses(_clean(spark, source_dir))


def address_category_mix(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Category mix at the k busiest block addresses."""
    return profiles.address_category_mix(_clean(spark, source_dir), k)


def category_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per category and hour of day."""
    return profiles.category_hour_profile(_clean(spark, source_dir))


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
_P = CLEAN_ROWS_SQL

HOUR_WEEKDAY_PROFILE_SQL = _P + """
SELECT CAST(isodow(offense_date_datetime) AS INTEGER) AS weekday, CAST(hour(offense_date_datetime) AS INTEGER) AS hour,
       count(*) AS incidents
FROM clean WHERE offense_date_datetime IS NOT NULL AND crime_id IS NOT NULL GROUP BY 1, 2"""

TYPE_FIRST_LAST_SEEN_SQL = _P + """
SELECT agency_crimetype_id, min(offense_date_datetime) AS first_seen, max(offense_date_datetime) AS last_seen,
       count(*) AS row_count
FROM clean WHERE agency_crimetype_id IS NOT NULL AND offense_date_datetime IS NOT NULL GROUP BY 1"""

NEW_TYPES_BY_MONTH_SQL = _P + """
SELECT first_month AS offense_month, count(*) AS new_types, list_sort(list(agency_crimetype_id)) AS types
FROM (SELECT agency_crimetype_id, min(offense_month) AS first_month FROM periods
      WHERE agency_crimetype_id IS NOT NULL AND offense_month IS NOT NULL GROUP BY 1)
GROUP BY 1"""

CATEGORY_MONTHLY_COUNTS_SQL = _P + "SELECT category, offense_month, count(crime_id) AS incidents FROM periods GROUP BY 1, 2"

CITY_MONTHLY_COUNTS_SQL = _P + "SELECT city, offense_month, count(crime_id) AS incidents FROM periods GROUP BY 1, 2"

CITY_NORMALIZED_COUNTS_SQL = f"""
SELECT {sql_clean_city()} AS city, count(*) AS incidents,
       coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), []) AS raw_values
FROM incident_records GROUP BY 1"""

DISTINCT_ID_MONTHLY_COUNTS_SQL = _P + """
SELECT agency_crimetype_id AS crime_type, offense_month, count(DISTINCT crime_id) AS distinct_ids,
       count(crime_id) AS published_count
FROM periods GROUP BY 1, 2"""

ADDRESS_REPEAT_TOP_SQL = _P + """
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, masked_address ASC) AS INTEGER) AS rank,
       masked_address, incidents, types
FROM (SELECT masked_address, count(*) AS incidents, count(DISTINCT agency_crimetype_id) AS types
      FROM clean WHERE masked_address IS NOT NULL AND crime_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""

GEO_HOTSPOT_CELLS_SQL = f"""
SELECT CAST(floor(CAST(coord1 AS DECIMAL(38, 18)) * 100) AS BIGINT) AS lat_cell,
       CAST(floor(CAST(coord2 AS DECIMAL(38, 18)) * 100) AS BIGINT) AS lon_cell,
       count(*) AS incidents
FROM incident_records
WHERE {sql_clean_coordinate('coord1')} IS NOT NULL AND {sql_clean_coordinate('coord2')} IS NOT NULL
  AND NOT ({sql_clean_coordinate('coord1')} = 0 AND {sql_clean_coordinate('coord2')} = 0)
GROUP BY 1, 2"""

COORDINATE_QUALITY_SQL = f"""
SELECT CASE WHEN coord1 IS NULL OR coord2 IS NULL THEN 'missing'
            WHEN {sql_clean_coordinate('coord1')} IS NULL OR {sql_clean_coordinate('coord2')} IS NULL THEN 'malformed'
            WHEN {sql_clean_coordinate('coord1')} = 0 AND {sql_clean_coordinate('coord2')} = 0 THEN 'zero'
            ELSE 'present' END AS status,
       count(*) AS row_count
FROM incident_records GROUP BY 1"""

_SERIES = """, per_day AS (
  SELECT category, offense_day, count(crime_id) AS incidents FROM periods
  WHERE category IS NOT NULL AND offense_day IS NOT NULL GROUP BY 1, 2
), calendar AS (
  SELECT category, CAST(unnest(generate_series(min(offense_day), max(offense_day), INTERVAL 1 DAY)) AS DATE) AS offense_day
  FROM per_day GROUP BY 1
), series AS (
  SELECT c.category, c.offense_day, CAST(coalesce(p.incidents, 0) AS BIGINT) AS incidents
  FROM calendar c LEFT JOIN per_day p ON p.category = c.category AND p.offense_day = c.offense_day
)
"""

ROLLING_CATEGORY_AVERAGE_SQL = _P + _SERIES + """
SELECT category, offense_day, incidents,
       sum(incidents) OVER (PARTITION BY category ORDER BY offense_day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) / 28.0 AS avg_28d
FROM series"""

DAILY_COUNT_ANOMALIES_SQL = _P + _SERIES + """
SELECT category, offense_day, incidents, baseline_mean, baseline_std FROM (
  SELECT category, offense_day, incidents,
         count(*) OVER w AS n, avg(incidents) OVER w AS baseline_mean, stddev_pop(incidents) OVER w AS baseline_std
  FROM series
  WINDOW w AS (PARTITION BY category ORDER BY offense_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
) WHERE n = 28 AND incidents > baseline_mean + 3 * baseline_std"""

DENSE_CATEGORY_MONTH_GRID_SQL = _P + """
, cats AS (SELECT DISTINCT category FROM periods WHERE category IS NOT NULL)
, months AS (
  SELECT CAST(unnest(generate_series(min(offense_month), max(offense_month), INTERVAL 1 MONTH)) AS DATE) AS offense_month
  FROM periods
)
, counts AS (
  SELECT category, offense_month, count(crime_id) AS incidents FROM periods
  WHERE category IS NOT NULL AND offense_month IS NOT NULL GROUP BY 1, 2
)
SELECT c.category, m.offense_month, CAST(coalesce(n.incidents, 0) AS BIGINT) AS incidents
FROM cats c CROSS JOIN months m
LEFT JOIN counts n ON n.category = c.category AND n.offense_month = m.offense_month"""


def _bad(name: str) -> str:
    if name == "offense_date":
        return f"({name} IS NOT NULL AND {sql_parse_time(name)} IS NULL)"
    if name in ("coord1", "coord2"):
        return f"({name} IS NOT NULL AND {sql_clean_coordinate(name)} IS NULL)"
    return "false"


VALIDATE_RAW_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {n} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {_bad(n)}) AS malformed_values FROM incident_records"
    for n in RAW_RECORD_FIELDS
)

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(RAW_RECORD_FIELDS)},
         list_filter([CASE WHEN {_bad('offense_date')} THEN 'offense_date' END,
                      CASE WHEN {_bad('coord1')} THEN 'coord1' END,
                      CASE WHEN {_bad('coord2')} THEN 'coord2' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM incident_records
) WHERE len(bad_fields) > 0"""

DUPLICATE_RECORDS_REPORT_SQL = f"""
SELECT {', '.join(RAW_RECORD_FIELDS)}, count(*) AS copies FROM incident_records
GROUP BY ALL HAVING count(*) >= 2"""

CONFLICTING_CRIME_IDS_SQL = f"""
SELECT crime_id, count(*) AS records, CAST(sum(n) AS BIGINT) AS row_count FROM (
  SELECT {', '.join(RAW_RECORD_FIELDS)}, count(*) AS n FROM incident_records WHERE crime_id IS NOT NULL GROUP BY ALL
) GROUP BY 1 HAVING count(*) >= 2"""

TYPE_CATEGORY_CONFLICTS_SQL = """
SELECT agency_crimetype_id, list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories,
       count(*) AS row_count
FROM incident_records WHERE agency_crimetype_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT category) >= 2"""

CATEGORY_SPELLING_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT category)) AS spellings, count(*) AS row_count
FROM incident_records WHERE category IS NOT NULL GROUP BY 1
HAVING count(DISTINCT category) >= 2"""

ADDRESS_CATEGORY_MIX_SQL = _P + """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY incidents DESC, masked_address ASC) AS INTEGER) AS rank,
         masked_address, incidents
  FROM (SELECT masked_address, count(*) AS incidents FROM clean
        WHERE masked_address IS NOT NULL AND crime_id IS NOT NULL GROUP BY 1)
  QUALIFY rank <= 20
)
SELECT t.rank, c.masked_address, c.category, count(*) AS incidents, count(*) / any_value(t.incidents) AS share
FROM clean c JOIN top t ON t.masked_address = c.masked_address
WHERE c.crime_id IS NOT NULL GROUP BY t.rank, c.masked_address, c.category"""

CATEGORY_HOUR_PROFILE_SQL = _P + """
SELECT category, CAST(hour(offense_date_datetime) AS INTEGER) AS hour, count(*) AS incidents
FROM clean WHERE offense_date_datetime IS NOT NULL AND crime_id IS NOT NULL GROUP BY 1, 2"""


_BAD = " OR ".join(
    f"({c} IS NOT NULL AND ({parsed}) IS NULL)"
    for c, parsed in (("offense_date", sql_parse_time()), ("coord1", sql_clean_coordinate("coord1")), ("coord2", sql_clean_coordinate("coord2")))
)

QUARANTINE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {sql_parse_time()}) AS DATE) AS offense_month, count(*) AS records,
       count(*) FILTER (WHERE {_BAD}) AS malformed_records, count(*) FILTER (WHERE {_BAD}) / count(*) AS malformed_share
FROM incident_records GROUP BY 1"""

QUARANTINE_FOLLOWUP_SQL = f"""
WITH bad_rows AS (SELECT crime_id, count(*) AS n FROM incident_records WHERE crime_id IS NOT NULL AND ({_BAD}) GROUP BY 1)
, feed AS (SELECT DISTINCT crime_id, change_id, change_kind, change_kind = 'upsert' AND ({_BAD}) AS bad FROM incident_updates)
, changes AS (SELECT crime_id, count(*) FILTER (WHERE bad) AS n, max(change_id) AS last_id, arg_max(change_kind, change_id) AS kind,
                     arg_max(bad, change_id) AS bad FROM feed GROUP BY 1)
SELECT crime_id, coalesce(r.n, 0) AS bad_rows, coalesce(c.n, 0) AS bad_changes,
       CASE WHEN kind = 'delete' THEN 'deleted' WHEN NOT bad THEN 'repaired' ELSE 'open' END AS status, last_id AS last_change_id
FROM bad_rows r FULL JOIN changes c USING (crime_id) WHERE r.n IS NOT NULL OR c.n > 0"""
