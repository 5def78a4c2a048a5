"""Profiles and data-quality checks against DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from blotter.operators import quality
from blotter.plans import profiles
from tests.conftest import assert_same_rows, source

CASES = [
    (profiles.hour_weekday_profile, profiles.HOUR_WEEKDAY_PROFILE_SQL),
    (profiles.type_first_last_seen, profiles.TYPE_FIRST_LAST_SEEN_SQL),
    (profiles.new_types_by_month, profiles.NEW_TYPES_BY_MONTH_SQL),
    (profiles.category_monthly_counts, profiles.CATEGORY_MONTHLY_COUNTS_SQL),
    (profiles.city_monthly_counts, profiles.CITY_MONTHLY_COUNTS_SQL),
    (profiles.city_normalized_counts, profiles.CITY_NORMALIZED_COUNTS_SQL),
    (profiles.distinct_id_monthly_counts, profiles.DISTINCT_ID_MONTHLY_COUNTS_SQL),
    (profiles.address_repeat_top, profiles.ADDRESS_REPEAT_TOP_SQL),
    (profiles.geo_hotspot_cells, profiles.GEO_HOTSPOT_CELLS_SQL),
    (profiles.coordinate_quality, profiles.COORDINATE_QUALITY_SQL),
    (profiles.rolling_category_average, profiles.ROLLING_CATEGORY_AVERAGE_SQL),
    (profiles.daily_count_anomalies, profiles.DAILY_COUNT_ANOMALIES_SQL),
    (profiles.dense_category_month_grid, profiles.DENSE_CATEGORY_MONTH_GRID_SQL),
    (profiles.validate_raw_records, profiles.VALIDATE_RAW_RECORDS_SQL),
    (profiles.quarantine_bad_records, profiles.QUARANTINE_BAD_RECORDS_SQL),
    (profiles.duplicate_records_report, profiles.DUPLICATE_RECORDS_REPORT_SQL),
    (profiles.conflicting_crime_ids, profiles.CONFLICTING_CRIME_IDS_SQL),
    (profiles.type_category_conflicts, profiles.TYPE_CATEGORY_CONFLICTS_SQL),
    (profiles.category_spelling_variants, profiles.CATEGORY_SPELLING_VARIANTS_SQL),
    (profiles.address_category_mix, profiles.ADDRESS_CATEGORY_MIX_SQL),
    (profiles.category_hour_profile, profiles.CATEGORY_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    assert_same_rows(job(spark, source(folder)), sql, source(folder))


def test_only_repeated_records_are_grouped(spark):
    raw = spark.range(0, 1000).selectExpr("string(if(id < 990, id, 7)) AS crime_id", "nullif(id % 2, 0) AS city")
    rows = quality.repeated_rows(raw, "crime_id")
    assert rows.groupBy("crime_id").count().collect() == [("7", 11)]
    nulls = raw.select("city").where("city is null").limit(2)
    assert quality.repeated_rows(nulls, "city").count() == 2
