"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (approx_count_distinct) with a
relative standard deviation of 1%, five standard deviations inside a 5%
bound. Quantiles use Spark's Greenwald-Khanna percentile_approx with an
accuracy of 10,000, a rank error of 1/10,000. Heavy hitters use mergeable
Misra-Gries summaries: each task keeps at most ceil(1/eps) counters however
many rows or distinct values it sees, and the summaries are merged by
summing, which undercounts any value by at most eps * N overall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import with_offense_periods

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_types_per_month(clean: DataFrame) -> DataFrame:
    """Estimated distinct non-null types per month with rows."""
    df = with_offense_periods(clean, day=False).where(F.col("offense_month").isNotNull())
    return df.groupBy("offense_month").agg(
        F.approx_count_distinct("agency_crimetype_id", DISTINCT_RSD).alias("approx_types")
    )


def approx_distinct_addresses_per_category(clean: DataFrame) -> DataFrame:
    """Estimated distinct non-null block addresses per category (null is a category)."""
    return clean.groupBy("category").agg(
        F.approx_count_distinct("masked_address", DISTINCT_RSD).alias("approx_addresses")
    )


def approx_daily_count_quantiles(clean: DataFrame) -> DataFrame:
    """Per type, the approximate median and 90th percentile of its daily counts."""
    df = with_offense_periods(clean, month=False)
    rows = df.where(F.col("agency_crimetype_id").isNotNull() & F.col("offense_day").isNotNull())
    per_day = rows.groupBy("agency_crimetype_id", "offense_day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("agency_crimetype_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("n", 0.5, QUANTILE_ACCURACY).cast("bigint").alias("p50"),
        F.percentile_approx("n", 0.9, QUANTILE_ACCURACY).cast("bigint").alias("p90"),
    )


def _misra_gries(key: str, capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches: at most `capacity` counters."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for value, n in batch[key].value_counts(sort=False).items():
                counters[value] = counters.get(value, 0) + int(n)
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest count from all and keep the positives.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {v: n - cut for v, n in counters.items() if n > cut}
        out = pd.DataFrame({key: list(counters), "count": list(counters.values()), "rows": 0})
        total = pd.DataFrame({key: [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype({"count": "int64", "rows": "int64"})

    return summarize


def approx_heavy_hitters(df: DataFrame, key: str, phi: float = 0.005, eps: float = 0.001) -> DataFrame:
    """Values of `key` with at least phi * N rows, none with fewer than (phi - eps) * N.

    The estimate lies between the true count minus eps * N and the true count.
    Nulls are not counted. One pass over the data; memory per task is bounded
    by the summary capacity, ceil(1/eps) counters.
    """
    capacity = math.ceil(1.0 / eps)
    values = df.select(key).where(F.col(key).isNotNull())
    summaries = values.mapInPandas(
        _misra_gries(key, capacity), f"`{key}` string, count long, rows long"
    )
    merged = summaries.groupBy(key).agg(F.sum("count").alias("approx"), F.sum("rows").alias("_rows"))
    return (
        merged.withColumn("_n", F.sum("_rows").over(Window.partitionBy()))  # at most capacity rows per task are left
        .where(F.col(key).isNotNull() & (F.col("approx") >= (phi - eps) * F.col("_n")))
        .select(key, F.col("approx").cast("bigint").alias("approx_incidents"))
    )


def approx_heavy_addresses(clean: DataFrame, phi: float = 0.005, eps: float = 0.001) -> DataFrame:
    """Block addresses holding at least phi of all rows with an address."""
    return approx_heavy_hitters(clean, "masked_address", phi, eps)
