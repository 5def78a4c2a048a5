"""Single operators over whole tables against DuckDB, plus the cleaning edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.operators import cleaning, counts
from blotter.plans import basics
from blotter.sources.tables import MissingColumnError, read_table_declared
from blotter import schemas
from tests.conftest import assert_same_rows, source

CASES = [
    (basics.scan_json_records, basics.SCAN_JSON_RECORDS_SQL),
    (basics.scan_parquet_schema, basics.SCAN_PARQUET_SCHEMA_SQL),
    (basics.table_external, basics.CLEAN_RECORDS_SQL),
    (basics.scan_table_schema, basics.CLEAN_RECORDS_SQL),
    (basics.sql_temp_view, basics.MONTHLY_COUNTS_SQL),
    (basics.project_columns, basics.PROJECT_COLUMNS_SQL),
    (basics.normalize_values, basics.NORMALIZE_VALUES_SQL),
    (basics.clean_records, basics.CLEAN_RECORDS_SQL),
    (basics.monthly_type_counts, basics.MONTHLY_COUNTS_SQL),
    (basics.daily_type_counts, basics.DAILY_COUNTS_SQL),
    (basics.agg_representative, basics.AGG_REPRESENTATIVE_SQL),
    (basics.agg_count_non_null, basics.AGG_COUNT_NON_NULL_SQL),
    (basics.sort_daily_counts, basics.SORTED_DAILY_COUNTS_SQL),
    (basics.limit_rows, basics.LIMITED_DAILY_COUNTS_SQL),
    (basics.parse_timestamp, basics.PARSE_TIMESTAMP_SQL),
    (basics.cast_double, basics.CAST_DOUBLE_SQL),
    (basics.extract_day, basics.EXTRACT_DAY_SQL),
    (basics.truncate_month, basics.TRUNCATE_MONTH_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    assert_same_rows(job(spark, source(folder)), sql, source(folder))


# Hand-written edge rows (made up for the test): month edges, repeats, null ids, a DST-gap
# time, two categories in a group, null dates and types, a leap day, and junk values.
EDGE_ROWS = [
    ("a1", "2022-01-31T23:59:59.000", "T1", "Theft", "RIVERTON", "41.1"),
    ("a2", "2022-02-01T00:00:00.000", "T1", "Theft", "R", "41.2"),
    ("a2", "2022-02-01T00:00:00.000", "T1", "Theft", "R", "41.2"),
    (None, "2022-02-01T08:00:00.000", "T1", None, "Riverton", None),
    ("a3", "2022-03-13T02:30:00.000", "T2", "Assault", "riverton", "0"),
    ("a4", "2022-03-13T09:00:00.123456", "T2", "Battery", "RR", "41.3"),
    ("a5", None, "T2", "Assault", None, "41.4"),
    ("a6", "1986-01-01T00:00:00.000", None, "Other", "Kellam", "-4.15e1"),
    (None, "2020-02-29T12:00:00.000", "T3", None, "Kellam", None),
    ("a7", "2021-02-30T10:00:00.000", "T3", "Other", "R ", "N/A"),
    ("a8", "15/07/2019 14:20", "T3", "Other", "", "x"),
    ("a9", "", "T3", "Other", "r", ""),
]


@pytest.fixture()
def edge_raw(spark):
    rows = [(i, d, t, "RS", c1, c1, None, None, cat, city) for i, d, t, cat, city, c1 in EDGE_ROWS]
    schema = "crime_id string, offense_date string, agency_crimetype_id string, state string, coord1 string, coord2 string, masked_address string, location struct<latitude:string,longitude:string,human_address:string>, category string, city string"
    return spark.createDataFrame(rows, schema).select(*schemas.RAW_RECORD_FIELDS)


def test_cleaning_edge_rows(edge_raw):
    got = {(r.crime_id, r.offense_date): r for r in cleaning.clean_records(edge_raw).collect()}
    assert got[("a1", "2022-01-31T23:59:59.000")].city == "Riverton"
    assert got[("a3", "2022-03-13T02:30:00.000")].city == "riverton"
    assert got[("a3", "2022-03-13T02:30:00.000")].offense_date_datetime == dt.datetime(2022, 3, 13, 2, 30)
    assert got[("a3", "2022-03-13T02:30:00.000")].coord1 == 0.0
    assert got[("a4", "2022-03-13T09:00:00.123456")].offense_date_datetime == dt.datetime(2022, 3, 13, 9, 0, 0, 123456)
    assert got[("a6", "1986-01-01T00:00:00.000")].coord1 == -41.5
    for key in [("a7", "2021-02-30T10:00:00.000"), ("a8", "15/07/2019 14:20"), ("a9", "")]:
        assert got[key].offense_date_datetime is None and got[key].coord1 is None
    assert got[("a7", "2021-02-30T10:00:00.000")].city == "R "
    assert got[("a9", "")].city == "r"


def test_monthly_and_daily_counts_on_edge_rows(edge_raw):
    clean = cleaning.clean_records(edge_raw)
    monthly = {(r.crime_type, str(r.offense_month)): (r.crime_type_category, r.monthly_crime_type_count)
               for r in counts.monthly_type_counts(clean).collect()}
    assert monthly[("T1", "2022-01-01")] == ("Theft", 1)
    assert monthly[("T1", "2022-02-01")] == ("Theft", 2)
    assert monthly[("T2", "2022-03-01")] == ("Assault", 2)
    assert monthly[("T2", "None")] == ("Assault", 1)
    assert monthly[(None, "1986-01-01")] == ("Other", 1)
    assert monthly[("T3", "2020-02-01")] == (None, 0)
    daily = {(r.agency_crimetype_id, str(r.offense_day)): r.daily_crimes for r in counts.daily_type_counts(clean).collect()}
    assert daily[("T1", "2022-02-01")] == 3
    assert daily[(None, "1986-01-01")] == 0


def test_strict_mode_raises_on_malformed(edge_raw):
    with pytest.raises(Exception, match="malformed"):
        cleaning.clean_records(edge_raw, strict=True).collect()
    ok = edge_raw.where("crime_id IN ('a1', 'a2')")
    assert cleaning.clean_records(ok, strict=True).count() == 3


def test_empty_table(spark, edge_raw):
    empty = edge_raw.limit(0)
    assert counts.monthly_type_counts(cleaning.clean_records(empty)).count() == 0


def test_declared_read_fails_on_missing_column(spark, edge_raw):
    edge_raw.drop("category").createOrReplaceTempView("no_category")
    with pytest.raises(MissingColumnError, match="category"):
        read_table_declared(spark, "no_category", schemas.RAW_RECORD_SCHEMA)


def test_counts_do_not_depend_on_input_partitioning(spark):
    from blotter.sources import tables
    from tests.conftest import spark_rows

    raw = tables.read_incident_records(spark, source("sf0.001"))
    base = spark_rows(counts.monthly_type_counts(cleaning.clean_records(raw)))
    for n in (1, 7, 23):
        assert spark_rows(counts.monthly_type_counts(cleaning.clean_records(raw.repartition(n)))) == base
    total = sum(r[3] for r in base)
    assert total == raw.where("crime_id IS NOT NULL").count()
