"""The refresh stages against DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from blotter.plans import refresh
from tests.conftest import assert_same_rows, source

SF = "sf0.01"


@pytest.mark.parametrize(
    "job, sql",
    [
        (refresh.land_clean_snapshot, refresh.LAND_CLEAN_SNAPSHOT_SQL),
        (refresh.load_curated_month_table, refresh.CURATED_MONTH_TABLE_SQL),
        (refresh.load_curated_day_table, refresh.CURATED_DAY_TABLE_SQL),
        (refresh.monthly_type_counts_job, refresh.MONTHLY_TYPE_COUNTS_SQL),
        (refresh.full_refresh, refresh.MONTHLY_TYPE_COUNTS_SQL),
        (refresh.daily_type_counts_job, refresh.DAILY_TYPE_COUNTS_SQL),
        (refresh.busiest_days_preview, refresh.BUSIEST_DAYS_PREVIEW_SQL),
        (refresh.daily_report_parquet, refresh.DAILY_REPORT_SQL),
        (refresh.table_layout_variants, refresh.TABLE_LAYOUT_VARIANTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", [SF, "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    assert_same_rows(job(spark, source(folder)), sql, source(folder))


def test_daily_rows_come_in_global_order(spark):
    rows = refresh.daily_type_counts_job(spark, source(SF)).collect()
    keys = [(-r.daily_crimes, r.agency_crimetype_id is None, r.agency_crimetype_id or "", r.offense_day is None, r.offense_day) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2], k[3], str(k[4])))


def _files(spark, path):
    import glob

    return sorted(glob.glob(path.replace("file:", "") + "/**/*.parquet", recursive=True))


def test_snapshot_is_gzip_and_curated_folders_are_months_sorted_by_category(spark):
    import os

    import pyarrow.parquet as pq

    from blotter.plans.lake import Lake

    lake = Lake(spark)
    landed = refresh.land_from_source(spark, source("sf0.001"), lake)
    for f in _files(spark, landed.path):
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(i).column(0).compression == "GZIP" for i in range(meta.num_row_groups))
    curated = refresh.build_curated(lake, refresh.register_external(lake, landed))
    location = lake.latest_version(refresh.CURATED_MONTH).replace("file:", "")
    folders = {d for d in os.listdir(location) if d.startswith("offense_month=")}
    months = {r[0] for r in spark.table(curated).select("offense_month").distinct().collect()}
    assert "offense_month=__HIVE_DEFAULT_PARTITION__" in folders and None in months
    assert len(folders) == len(months)
    for f in _files(spark, location):
        cats = pq.ParquetFile(f).read(columns=["category"]).column("category").to_pylist()
        key = [(c is not None, c or "") for c in cats]
        assert key == sorted(key)


def test_layouts_are_written_compactly(spark):
    import pyarrow.parquet as pq

    refresh.table_layout_variants(spark, source("sf0.001"))
    for layout in refresh.LAYOUTS:
        file = spark.table(f"blotter.layout_{layout}").inputFiles()[0].removeprefix("file://")
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_range_query_prunes_partitions(spark):
    from blotter.plans import reports

    plan = reports.monthly_counts_for_range(spark, source("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(offense_month" in plan


def test_refresh_is_idempotent_and_a_smaller_rerun_leaves_nothing_behind(spark, tmp_path):
    from blotter.plans.lake import Lake
    from tests.conftest import spark_rows

    lake = Lake(spark, root=f"{spark.conf.get('spark.blotter.lake')}-rerun")
    first = spark_rows(refresh.full_refresh(spark, source("sf0.001"), lake))
    again = spark_rows(refresh.full_refresh(spark, source("sf0.001"), lake))
    assert first == again
    small = str(tmp_path / "small")
    raw = spark.read.parquet(f"{source('sf0.001')}/incident_records.parquet")
    raw.where("offense_date >= '2022'").write.parquet(f"{small}/incident_records.parquet")
    result = refresh.full_refresh(spark, small, lake)
    months = {r[0] for r in spark.table(lake.table(refresh.CURATED_MONTH)).select("offense_month").distinct().collect()}
    assert all(m is None or m.year >= 2022 for m in months)
    assert {r.offense_month for r in result.collect()} <= months
    assert spark.table(lake.table(refresh.CURATED_MONTH)).count() == raw.where("offense_date >= '2022'").count()


def test_a_failed_stage_leaves_the_previous_tables_readable(spark, tmp_path):
    from blotter.plans.lake import Lake
    from tests.conftest import spark_rows

    lake = Lake(spark, root=f"{spark.conf.get('spark.blotter.lake')}-failure")
    before = spark_rows(refresh.full_refresh(spark, source("sf0.001"), lake))
    raw = spark.read.parquet(f"{source('sf0.001')}/incident_records.parquet")
    with pytest.raises(Exception, match="malformed"):
        refresh.land_snapshot(lake, raw, strict=True)
    assert spark_rows(spark.table(lake.table(refresh.MONTHLY_RESULT))) == before
    assert spark.table(lake.table(refresh.EXTERNAL)).count() == raw.count()
    assert lake.latest_version(refresh.SNAPSHOT) is not None
