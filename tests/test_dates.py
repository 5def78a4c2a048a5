"""Dates in other formats."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.functions.parsing import parse_in_format
from blotter.plans import dates
from tests.conftest import assert_same_rows, source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    assert_same_rows(dates.repair_offense_dates(spark, source(folder)), dates.REPAIR_OFFENSE_DATES_SQL, source(folder))


def test_an_explicit_format_wins(spark):
    found = dates.repair_offense_dates(spark, source("sf0.01"), "day_first").where("repaired_datetime is not null")
    assert {r.date_format for r in found.select("date_format").distinct().collect()} <= {"day_first"}


@pytest.mark.parametrize("text, day_first, month_first", [
    ("13/03/2022", dt.datetime(2022, 3, 13), None),
    (" 03/13/2022 07:05 ", None, dt.datetime(2022, 3, 13, 7, 5)),
    ("01/02/2022 23:59:58", dt.datetime(2022, 2, 1, 23, 59, 58), dt.datetime(2022, 1, 2, 23, 59, 58)),
    ("30/02/2022", None, None), ("1/2/2022", None, None), ("01/02/2022 24:00", None, None), ("01/02/2022 7:00", None, None), ("", None, None), (None, None, None),
])
def test_formats(spark, text, day_first, month_first):
    row = spark.createDataFrame([(text,)], "t string").select(parse_in_format("t", "day_first"), parse_in_format("t", "month_first")).first()
    assert tuple(row) == (day_first, month_first)


def test_a_tie_has_no_format(spark):
    texts = spark.createDataFrame([("01/02/2022",), ("N/A",)], "t string")
    assert dates.likely_format(texts, "t") is None
    assert dates.likely_format(texts.unionByName(spark.createDataFrame([("13/02/2022",)], "t string")), "t") == "day_first"
