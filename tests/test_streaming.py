"""The feed read as a stream: results, out-of-order and repeated delivery, restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.operators.places import place_reports
from blotter.sources import tables
from blotter.streaming import feed
from tests.conftest import assert_same_rows, source

CASES = [
    (feed.streaming_monthly_counts, feed.STREAMING_MONTHLY_COUNTS_SQL),
    (feed.streaming_hourly_changes, feed.STREAMING_HOURLY_CHANGES_SQL),
    (feed.streaming_late_reports, feed.STREAMING_LATE_REPORTS_SQL),
    (feed.streaming_near_repeat_alerts, feed.STREAMING_NEAR_REPEAT_ALERTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    assert_same_rows(job(spark, source(folder)), sql, source(folder))


def test_alerts_do_not_depend_on_arrival_order_or_repeats(spark):
    updates = tables.read_incident_updates(spark, source("sf0.01"))
    records = tables.read_incident_records(spark, source("sf0.01"))
    known = place_reports(records.withColumns({"change_id": F.lit(None).cast("bigint"), "updated_at": F.lit(None).cast("timestamp_ntz")}))
    folder = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    apply = feed.alert_batch(known, folder)
    for epoch, part in enumerate([2, 0, 2, 1]):
        apply(updates.where(F.pmod("change_id", F.lit(3)) == part), epoch)
    got = spark.read.schema(feed.ALERTS_SCHEMA).parquet(f"{folder}/alerts")
    assert got.count() > 0
    assert_same_rows(got, feed.STREAMING_NEAR_REPEAT_ALERTS_SQL, source("sf0.01"))


def test_later_alert_call_repeats_nothing(spark):
    first = feed.streaming_near_repeat_alerts(spark, source("odd")).count()
    assert feed.streaming_near_repeat_alerts(spark, source("odd")).count() == first


class Stop(Exception):
    """Raised to simulate a stream stopped inside an epoch."""


def test_a_second_call_reads_new_files_alone(spark):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    updates = tables.read_incident_updates(spark, source("sf0.001"))
    write = lambda rows, name: rows.coalesce(1).write.parquet(f"{folder}/incident_updates-{name}.parquet")
    write(updates.where("change_id % 2 = 0"), "a")
    feed.streaming_hourly_changes(spark, folder)
    first = feed.streaming_late_reports(spark, folder).count()
    write(updates, "b")  # repeats all changes of the first file
    want = updates.dropDuplicates(["change_id"])
    assert feed.streaming_hourly_changes(spark, folder).agg(F.sum("changes")).first()[0] == want.count()
    late = feed.streaming_late_reports(spark, folder)
    assert 0 < first < late.count() == late.select("change_id").distinct().count()
