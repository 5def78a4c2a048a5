"""Dashboard and trend reports against DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from blotter.plans import reports
from tests.conftest import assert_same_rows, source

CASES = [
    (reports.report_total, reports.REPORT_TOTAL_SQL),
    (reports.report_category_share, reports.REPORT_CATEGORY_SHARE_SQL),
    (reports.report_monthly_trend, reports.REPORT_MONTHLY_TREND_SQL),
    (reports.report_top_types, reports.REPORT_TOP_TYPES_SQL),
    (reports.top_types_per_year, reports.TOP_TYPES_PER_YEAR_SQL),
    (reports.top_types_per_category, reports.TOP_TYPES_PER_CATEGORY_SQL),
    (reports.seasonal_peak_by_year, reports.SEASONAL_PEAK_BY_YEAR_SQL),
    (reports.monthly_rank_within_year, reports.MONTHLY_RANK_WITHIN_YEAR_SQL),
    (reports.yearly_totals, reports.YEARLY_TOTALS_SQL),
    (reports.category_share_by_year, reports.CATEGORY_SHARE_BY_YEAR_SQL),
    (reports.category_year_over_year, reports.CATEGORY_YEAR_OVER_YEAR_SQL),
    (reports.monthly_counts_vs_staffing, reports.MONTHLY_COUNTS_VS_STAFFING_SQL),
    (reports.monthly_counts_for_range, reports.MONTHLY_COUNTS_FOR_RANGE_SQL),
    (reports.monthly_type_share, reports.MONTHLY_TYPE_SHARE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    assert_same_rows(job(spark, source(folder)), sql, source(folder))


def test_range_reads_only_its_partitions(spark):
    plan = reports.monthly_counts_for_range(spark, source("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(offense_month" in plan
