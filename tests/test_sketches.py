"""Approximate aggregates against exact answers and their stated error bounds."""

from __future__ import annotations

import pytest

from blotter.operators import sketches
from blotter.operators.cleaning import CLEAN_ROWS_SQL as CLEAN
from blotter.plans import profiles, refresh
from tests.conftest import duck, source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_types_per_month_within_five_percent(spark, folder):
    got = {r.offense_month: r.approx_types for r in profiles.approx_distinct_types_per_month(spark, source(folder)).collect()}
    exact = dict(duck(source(folder)).execute(
        CLEAN + "SELECT offense_month, count(DISTINCT agency_crimetype_id) FROM periods "
        "WHERE offense_month IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_addresses_per_category_within_five_percent(spark, folder):
    got = {r.category: r.approx_addresses for r in profiles.approx_distinct_addresses_per_category(spark, source(folder)).collect()}
    exact = dict(duck(source(folder)).execute(
        "SELECT category, count(DISTINCT masked_address) FROM incident_records GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_quantiles_have_rank_error_below_one_percent(spark, folder):
    got = {r.agency_crimetype_id: r for r in profiles.approx_daily_count_quantiles(spark, source(folder)).collect()}
    samples = {}
    for t, n in duck(source(folder)).execute(
        CLEAN + "SELECT agency_crimetype_id, count(*) FROM periods WHERE agency_crimetype_id IS NOT NULL "
        "AND offense_day IS NOT NULL GROUP BY agency_crimetype_id, offense_day").fetchall():
        samples.setdefault(t, []).append(n)
    assert got.keys() == samples.keys()
    for t, values in samples.items():
        n = len(values)
        assert got[t].days == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert v in values
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_addresses_meet_the_guarantee(spark, folder):
    got = {r.masked_address: r.approx_incidents for r in profiles.approx_heavy_addresses(spark, source(folder)).collect()}
    rows = duck(source(folder)).execute(
        "SELECT masked_address, count(*) FROM incident_records WHERE masked_address IS NOT NULL GROUP BY 1").fetchall()
    exact = dict(rows)
    total = sum(exact.values())
    phi, eps = 0.005, 0.001
    for address, n in exact.items():
        if n >= phi * total:
            assert address in got
    for address, est in got.items():
        assert exact[address] >= (phi - eps) * total
        assert exact[address] - eps * total <= est <= exact[address]


def test_heavy_hitters_keep_memory_bounded_on_a_skewed_input(spark):
    # Made-up values: one value holds a third of the rows, the rest are all distinct.
    df = spark.range(30_000).selectExpr("CASE WHEN id % 3 = 0 THEN 'hot' ELSE CAST(id AS STRING) END AS v").repartition(4)
    got = {r.v: r.approx_incidents for r in sketches.approx_heavy_hitters(df, "v", phi=0.01, eps=0.002).collect()}
    assert set(got) == {"hot"}
    assert 10_000 - 0.002 * 30_000 <= got["hot"] <= 10_000


def test_schema_listing_matches_the_files(spark):
    import pyarrow.parquet as pq

    rows = refresh.scan_parquet_inferred(spark, source("sf0.01")).orderBy("position").collect()
    names = pq.read_schema(f"{source('sf0.01')}/incident_records.parquet").names
    assert [r.column_name for r in rows] == names
    assert [r.position for r in rows] == list(range(1, len(names) + 1))
    assert rows[names.index("location")].data_type == "struct<latitude:string,longitude:string,human_address:string>"
    assert {r.data_type for r in rows if r.column_name != "location"} == {"string"}
