"""Sprees, near-duplicate groups and models, against DuckDB or brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import models, sequences
from blotter.operators.cleaning import clean_records
from blotter.plans import patterns
from blotter.plans.lake import Lake
from blotter.sources import tables
from tests.conftest import assert_same_rows, source, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sprees_match_duckdb(spark, folder):
    assert_same_rows(patterns.repeat_location_sprees(spark, source(folder)), patterns.REPEAT_LOCATION_SPREES_SQL, source(folder))


def brute_force_groups(rows, minutes=60):
    """Union-find over every pair of rows: the definition, quadratic on purpose."""
    ids = sorted({r[0] for r in rows})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            if a[0] != b[0] and a[1] == b[1] and a[2] == b[2] and abs((a[3] - b[3]).total_seconds()) <= minutes * 60:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_duplicates_match_brute_force(spark, folder):
    got = {r.crime_id: (r.cluster_id, r.cluster_size) for r in patterns.near_duplicate_reports(spark, source(folder)).collect()}
    clean = clean_records(tables.read_incident_records(spark, source(folder)))
    rows = [
        (r.crime_id, r.agency_crimetype_id, r.masked_address, r.offense_date_datetime)
        for r in clean.where(
            "crime_id IS NOT NULL AND agency_crimetype_id IS NOT NULL AND masked_address IS NOT NULL "
            "AND offense_date_datetime IS NOT NULL"
        ).collect()
    ]
    rows.sort(key=lambda r: (r[1], r[2], r[3]))
    # Only rows sharing (type, address) can link; compare within those groups.
    by_key = {}
    for r in rows:
        by_key.setdefault((r[1], r[2]), []).append(r)
    pairs = [r for g in by_key.values() if len(g) > 1 for r in g]
    assert got == brute_force_groups(pairs)
    assert got, "the table should contain near-duplicate reports"


def test_near_duplicates_link_across_midnight_and_chains(spark):
    # Made-up rows: a chain across midnight, copies of one id, and a pair 61 minutes apart.
    t = dt.datetime(2022, 3, 1, 23, 30)
    rows = [
        ("b", "T", "A", t), ("c", "T", "A", t + dt.timedelta(minutes=50)), ("a", "T", "A", t + dt.timedelta(minutes=100)),
        ("a", "T", "A", t + dt.timedelta(minutes=100)), ("d", "T", "B", t), ("e", "T", "B", t + dt.timedelta(minutes=61)),
        ("f", "U", "A", t + dt.timedelta(minutes=10)),
    ]
    df = spark.createDataFrame(rows, "crime_id string, agency_crimetype_id string, masked_address string, offense_date_datetime timestamp_ntz")
    got = {r.crime_id: (r.cluster_id, r.cluster_size) for r in sequences.near_duplicate_reports(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_sprees_stitch_across_month_buckets(spark):
    # Made-up rows: a spree crossing a month boundary, then a gap of more than a day.
    t = dt.datetime(2022, 1, 31, 20, 0)
    rows = [("X", t + dt.timedelta(hours=h), "T") for h in (0, 10, 30, 80, 90)] + [("X", t + dt.timedelta(hours=100), None)]
    df = spark.createDataFrame(rows, "masked_address string, offense_date_datetime timestamp_ntz, agency_crimetype_id string")
    df = df.withColumn("crime_id", F.lit("id"))
    got = sorted((r.spree_start, r.incidents, r.types) for r in sequences.repeat_location_sprees(df).collect())
    assert got == [(t, 3, 1), (t + dt.timedelta(hours=80), 3, 1)]


def test_hotspot_clusters_assign_every_point_to_its_nearest_centre(spark):
    import numpy as np

    clean = clean_records(tables.read_incident_records(spark, source("sf0.01")))
    out = sorted(patterns.hotspot_clusters(spark, source("sf0.01")).collect())
    assert len(out) == 8
    points = np.array([(r.coord1, r.coord2) for r in models.mappable_points(clean).select("coord1", "coord2").collect()])
    centres = np.array([(r.centre_lat, r.centre_lon) for r in out])
    nearest = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert [r.incidents for r in out] == [int((nearest == i).sum()) for i in range(len(out))]
    for r in out:
        assert 41 < r.centre_lat < 42 and -89 < r.centre_lon < -88


def test_imputation_beats_the_overall_mode_on_held_out_rows(spark):
    clean = clean_records(tables.read_incident_records(spark, source("sf0.01"))).where("category IS NOT NULL")
    train, test = clean.randomSplit([0.8, 0.2], seed=3)
    hidden = test.withColumn("truth", F.col("category")).withColumn("category", F.lit(None).cast("string"))
    predicted = models.impute_missing_category(train.unionByName(hidden.drop("truth"), allowMissingColumns=True))
    scored = predicted.join(hidden.select("crime_id", "truth").dropDuplicates(["crime_id"]), "crime_id")
    accuracy = scored.select(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]
    baseline = test.groupBy("category").count().orderBy(F.desc("count")).first()[1] / test.count()
    assert accuracy > 0.9 > baseline


def test_forecast_repeats_a_flat_seasonal_series(spark):
    # Made-up monthly result: two years of the same seasonal pattern for one label.
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [("T", m, "L", 10 + m.month) for m in months]
    monthly = spark.createDataFrame(rows, "crime_type string, offense_month date, crime_type_category string, monthly_crime_type_count bigint")
    got = sorted((r.forecast_month, r.forecast) for r in models.forecast_monthly_counts(monthly).collect())
    assert got == [(dt.date(2022, m, 1), float(10 + m)) for m in range(1, 13)]


def test_clustered_points_are_spread_over_tasks(spark):
    Lake(spark).checkpoint_dir()
    points = spark.range(0, 1000, 1, 1).selectExpr("string(id) AS crime_id", "double(id % 7) AS coord1", "double(id % 3) AS coord2")
    spread = models.spread_points(points, per_task=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == 1000
    assert spark_rows(spread) == spark_rows(points.select("coord1", "coord2"))
