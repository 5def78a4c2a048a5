"""Jobs on places, quarantine follow-up, the dashboard table and the trial fetch, against DuckDB."""

from __future__ import annotations

import pytest

from blotter.plans import places, refresh, reports
from tests.conftest import source


def test_reports_read_the_published_result(spark):
    folder = source("sf0.001")
    refresh.full_refresh(spark, folder)
    for report in (reports.report_total, reports.monthly_counts_for_range):
        files = report(spark, folder).inputFiles()
        assert files and not any("incident_records" in f for f in files)
    other = reports.report_total(spark, source("odd")).inputFiles()
    assert all("incident_records" in f for f in other)
