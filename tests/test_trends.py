"""Seasonal adjustment and expected late reports, against DuckDB and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.operators import trends as operators
from blotter.plans import trends
from tests.conftest import assert_same_rows, source

CASES = [
    (trends.seasonally_adjusted_counts, trends.SEASONALLY_ADJUSTED_COUNTS_SQL),
    (trends.expected_late_reports, trends.EXPECTED_LATE_REPORTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    assert_same_rows(job(spark, source(folder)), sql, source(folder))


def test_latest_day_is_raised_by_the_growth_of_earlier_days(spark):
    # Made-up reports: of four incidents of 1 March two are reported a day late; 3 March is the feed's last day.
    days = [(1, 1), (1, 1), (1, 2), (1, 2), (3, 3)]
    rows = [(i, "upsert", f"id{i}", f"2024-03-0{d}T08:00:00", dt.datetime(2024, 3, r, 12)) for i, (d, r) in enumerate(days)]
    updates = spark.createDataFrame(rows, "change_id long, change_kind string, crime_id string, offense_date string, updated_at timestamp_ntz")
    got = operators.expected_late_reports(spark.createDataFrame([], "crime_id string"), updates).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2024, 3, 1), 4, 4.0, 0.0), (dt.date(2024, 3, 3), 1, 2.0, 1.0)]
    assert operators.expected_late_reports(spark.createDataFrame([], "crime_id string"), updates.limit(0)).count() == 0
