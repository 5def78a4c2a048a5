"""Runs of incidents close in time: sprees at one address and near-duplicate reports.

A run is a maximal sequence of rows, ordered by time, in which each row
follows the previous one within a gap. Sorting one address's whole history
in one task would put a hot address (a store with a large share of all
incidents) on a single executor, so runs are first found inside time buckets
(address and month, or type, address and day) and then stitched across bucket
boundaries from the per-run summaries, which are far fewer than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components

MICROS_PER_HOUR = 3_600_000_000


def _gap(later: F.Column, earlier: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def runs_by_gap(rows: DataFrame, keys: list[str], ts: str, max_gap_micros: int, tiebreak: list[str] = ()) -> DataFrame:
    """Add `_run`: the number of the run of each row within its keys, by time order."""
    w = Window.partitionBy(*keys).orderBy(ts, *tiebreak)
    prev = F.lag(ts).over(w)
    starts = F.when(prev.isNull() | (_gap(F.col(ts), prev) > max_gap_micros), 1).otherwise(0)
    return rows.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def repeat_location_sprees(clean: DataFrame, gap_hours: int = 24, min_rows: int = 3) -> DataFrame:
    """Runs of at least min_rows incidents at one address, each within gap_hours of the last."""
    gap = gap_hours * MICROS_PER_HOUR
    rows = clean.where(
        F.col("masked_address").isNotNull() & F.col("offense_date_datetime").isNotNull() & F.col("crime_id").isNotNull()
    )
    # Rows at the same address and time always share a run: count them once, so
    # even copies of one record filling a third of the table are one row here.
    stamps = rows.groupBy("masked_address", F.col("offense_date_datetime").alias("ts")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("agency_crimetype_id").alias("types")
    )
    stamps = stamps.withColumn("_bucket", F.trunc(F.to_date("ts"), "month"))
    runs = runs_by_gap(stamps, ["masked_address", "_bucket"], "ts", gap).groupBy("masked_address", "_bucket", "_run").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.sum("n").alias("n"),
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"),
    )
    w = Window.partitionBy("masked_address").orderBy("start", "_bucket")
    prev_end = F.lag("end").over(w)
    starts = F.when(prev_end.isNull() | (_gap(F.col("start"), prev_end) > gap), 1).otherwise(0)
    stitched = runs.withColumn("_start", starts).withColumn(
        "_spree", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    sprees = stitched.groupBy("masked_address", "_spree").agg(
        F.min("start").alias("spree_start"),
        F.max("end").alias("spree_end"),
        F.sum("n").cast("bigint").alias("incidents"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("bigint").alias("types"),
    )
    return sprees.where(F.col("incidents") >= min_rows).drop("_spree")


def near_duplicate_reports(clean: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Crime ids linked through same type and address within window_minutes, transitively.

    Within one (type, address) ordered by time, two rows within the window
    are always joined by a chain of consecutive rows within the window, so a
    run's members are linked to the run's least id (one edge per row, never
    all pairs). Runs cut by day buckets are stitched through their least ids.
    """
    gap = window_minutes * 60_000_000
    keys = ["agency_crimetype_id", "masked_address"]
    rows = clean.where(
        F.col("crime_id").isNotNull()
        & F.col("agency_crimetype_id").isNotNull()
        & F.col("masked_address").isNotNull()
        & F.col("offense_date_datetime").isNotNull()
    ).select(*keys, F.col("offense_date_datetime").alias("ts"), "crime_id")
    # Copies of a row link nothing new; dropping them bounds each window by distinct reports.
    rows = rows.distinct().withColumn("_bucket", F.to_date("ts"))
    in_run = runs_by_gap(rows, [*keys, "_bucket"], "ts", gap, ["crime_id"])
    run_keys = [*keys, "_bucket", "_run"]
    with_root = in_run.withColumn("_root", F.min("crime_id").over(Window.partitionBy(*run_keys)))
    member_edges = with_root.where(F.col("crime_id") != F.col("_root")).select(
        F.col("crime_id").alias("src"), F.col("_root").alias("dst")
    )
    runs = with_root.groupBy(*run_keys).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.first("_root").alias("root")
    )
    w = Window.partitionBy(*keys).orderBy("start", "_bucket", "_run")
    stitched = runs.select(
        "root",
        "start",
        F.lag("end").over(w).alias("prev_end"),
        F.lag("root").over(w).alias("prev_root"),
    ).where(F.col("prev_end").isNotNull() & (_gap(F.col("start"), F.col("prev_end")) <= gap))
    run_edges = stitched.where(F.col("root") != F.col("prev_root")).select(
        F.col("root").alias("src"), F.col("prev_root").alias("dst")
    )
    components = connected_components(member_edges.unionByName(run_edges))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("crime_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
