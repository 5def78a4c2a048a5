"""Change-feed jobs against DuckDB, and restartable daily batches."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter import schemas
from blotter.operators import changes as merging
from blotter.operators.changes import apply_changes
from blotter.operators.cleaning import clean_records, with_offense_periods
from blotter.operators.counts import monthly_type_counts
from blotter.plans import layouts
from blotter.sources import tables
from tests.conftest import  spark_rows


def test_many_changes_are_merged_without_sending_all_ids_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(merging, "FEW_RECORDS", 3)
    empty = dict.fromkeys(schemas.CHANGE_RECORD_FIELDS)
    record = lambda name, **values: {"crime_id": name, "location": None} | empty | values
    raw = spark.createDataFrame([record("a"), record("a"), record("b"), record("kept"), record("kept"), record(None)], schemas.RAW_RECORD_SCHEMA)
    change = lambda n, name, kind, city: {"change_id": n, "updated_at": dt.datetime(2023, 4, 1), "change_kind": kind, "crime_id": name} | empty | {"city": city}
    feed = [change(1, "a", "upsert", "old"), change(2, "a", "upsert", "new"), change(2, "a", "upsert", "new"), change(3, "b", "delete", None), change(4, "c", "upsert", "first")]
    merged = apply_changes(clean_records(raw), spark.createDataFrame(feed, schemas.UPDATES_SCHEMA)).select("crime_id", "city", "last_change_id")
    assert "BroadcastHashJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted([("a", "new", 2), ("c", "first", 4), ("kept", None, None), ("kept", None, None), (None, None, None)], key=repr)


class Stop(Exception):
    """Raised to simulate a job stopped at a given point."""


def test_few_records_are_replaced_without_a_shuffle_of_the_table(spark):
    # Made up for the test: one record goes, one moves to another month, one comes twice and two have no id.
    row = "crime_id string, offense_date string, category string, offense_date_datetime timestamp_ntz"

    def rows(*records):
        found = [(i, f"2022-0{m}-01T00:00:00", c, dt.datetime(2022, m, 1)) for i, m, c in records]
        return spark.createDataFrame(found, row).selectExpr(*[c if c in row else f"CAST(NULL AS {t}) AS {c}" for c, t in clean_types])

    clean_types = [(f.name, f.dataType.simpleString()) for f in schemas.CLEAN_SCHEMA.fields]
    current = with_offense_periods(rows(("a", 1, "A"), ("b", 1, "B"), ("c", 2, "C"), ("c", 2, "C"), (None, 1, "D")), day=False)
    left = spark.createDataFrame([("a", dt.date(2022, 1, 1)), ("b", dt.date(2022, 1, 1))], "crime_id string, offense_month date")
    added = rows(("b", 2, "B"), (None, 2, "E"))
    got = layouts.replaced_in_place(current, left, added)
    assert spark_rows(got) == spark_rows(layouts.replaced_by_month(current, left, added, {}))
    assert sorted((r.crime_id or "", r.offense_month.month) for r in got.collect()) == [("", 1), ("", 2), ("b", 2), ("c", 2), ("c", 2)]
