"""Profiles of the clean incident rows: when, where and what.

Aggregations group on low-cardinality keys (type, category, city, month, day,
map cell), so map-side partial aggregation shrinks the data before any
shuffle, however skewed a key is. Day series are built from per-day counts,
never from raw rows, so a window over one category holds at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing
from blotter.operators.cleaning import with_offense_periods


def _periods(clean: DataFrame) -> DataFrame:
    missing = [c for c in ("offense_day", "offense_month") if c not in clean.columns]
    if not missing:
        return clean
    return with_offense_periods(clean, day="offense_day" in missing, month="offense_month" in missing)


def hour_weekday_profile(clean: DataFrame) -> DataFrame:
    """Incidents by ISO weekday (1 = Monday) and hour of the offense time as written."""
    ts = F.col("offense_date_datetime")
    rows = clean.where(ts.isNotNull() & F.col("crime_id").isNotNull())
    return rows.groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("incidents"))


def type_first_last_seen(clean: DataFrame) -> DataFrame:
    """Earliest and latest offense time and row count of each type."""
    rows = clean.where(F.col("agency_crimetype_id").isNotNull() & F.col("offense_date_datetime").isNotNull())
    return rows.groupBy("agency_crimetype_id").agg(
        F.min("offense_date_datetime").alias("first_seen"),
        F.max("offense_date_datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("row_count"),
    )


def new_types_by_month(clean: DataFrame) -> DataFrame:
    """Months in which types first occur, with those types in code-point order."""
    df = _periods(clean)
    rows = df.where(F.col("agency_crimetype_id").isNotNull() & F.col("offense_month").isNotNull())
    first = rows.groupBy("agency_crimetype_id").agg(F.min("offense_month").alias("offense_month"))
    return first.groupBy("offense_month").agg(
        F.count(F.lit(1)).alias("new_types"),
        F.sort_array(F.collect_list("agency_crimetype_id")).alias("types"),
    )


def category_monthly_counts(clean: DataFrame) -> DataFrame:
    """Non-null crime ids per raw category and month; null keys form groups."""
    return _periods(clean).groupBy("category", "offense_month").agg(F.count("crime_id").alias("incidents"))


def city_monthly_counts(clean: DataFrame) -> DataFrame:
    """Non-null crime ids per cleaned city and month; null keys form groups."""
    return _periods(clean).groupBy("city", "offense_month").agg(F.count("crime_id").alias("incidents"))


def city_normalized_counts(raw: DataFrame, city_map=parsing.CITY_MAP) -> DataFrame:
    """Rows per cleaned city and the raw spellings that collapse into it."""
    spelled = raw.groupBy(parsing.normalize_values("city", city_map).alias("clean_city"), "city").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return spelled.groupBy(F.col("clean_city").alias("city")).agg(
        F.sum("_n").cast("bigint").alias("incidents"),
        F.sort_array(F.collect_list("city")).alias("raw_values"),
    )


def distinct_id_monthly_counts(clean: DataFrame) -> DataFrame:
    """Per (type, month): distinct non-null crime ids next to the published row count."""
    return _periods(clean).groupBy(F.col("agency_crimetype_id").alias("crime_type"), "offense_month").agg(
        F.count_distinct("crime_id").alias("distinct_ids"),
        F.count("crime_id").alias("published_count"),
    )


def address_repeat_top(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k block addresses with the most incidents, with their distinct type count."""
    rows = clean.where(F.col("masked_address").isNotNull() & F.col("crime_id").isNotNull())
    per_address = rows.groupBy("masked_address").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("agency_crimetype_id").alias("types"),
    )
    order = [F.desc("incidents"), F.asc("masked_address")]
    top = per_address.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "masked_address", "incidents", "types"
    )


def _cell(text: str) -> F.Column:
    # Exact decimal arithmetic on the text, so 41.349999 lands in cell 4134.
    return F.floor(F.col(text).try_cast("decimal(38,28)") * F.lit(100)).cast("bigint")


def geo_hotspot_cells(raw: DataFrame) -> DataFrame:
    """Incidents per 0.01-degree map cell, over rows with a known, non-zero point."""
    lat, lon = parsing.cast_double("coord1"), parsing.cast_double("coord2")
    rows = raw.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
    return rows.groupBy(_cell("coord1").alias("lat_cell"), _cell("coord2").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def coordinate_quality(raw: DataFrame) -> DataFrame:
    """Rows per coordinate status: missing, malformed, zero or present."""
    c1, c2 = F.col("coord1"), F.col("coord2")
    d1, d2 = parsing.cast_double(c1), parsing.cast_double(c2)
    status = (
        F.when(c1.isNull() | c2.isNull(), "missing")
        .when(d1.isNull() | d2.isNull(), "malformed")
        .when((d1 == 0) & (d2 == 0), "zero")
        .otherwise("present")
    )
    return raw.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("row_count"))


def daily_category_series(clean: DataFrame) -> DataFrame:
    """Per category, every day from its first to its last day with rows, zero-filled.

    incidents counts the day's rows with a non-null crime_id. The per-day
    counts are aggregated first; the calendar is then generated per category
    from its first and last day and joined back on (category, day).
    """
    rows = _periods(clean).where(F.col("category").isNotNull() & F.col("offense_day").isNotNull())
    per_day = rows.groupBy("category", "offense_day").agg(F.count("crime_id").alias("incidents"))
    bounds = per_day.groupBy("category").agg(F.min("offense_day").alias("_first"), F.max("offense_day").alias("_last"))
    calendar = bounds.select(
        "category", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("offense_day")
    )
    return calendar.join(per_day, ["category", "offense_day"], "left").select(
        "category", "offense_day", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def rolling_category_average(clean: DataFrame, days: int = 28) -> DataFrame:
    """Daily incidents per category with the mean of the trailing `days` days.

    Days before a category's first day count 0, so the divisor is always `days`.
    """
    series = daily_category_series(clean)
    w = Window.partitionBy("category").orderBy("offense_day").rowsBetween(-(days - 1), 0)
    return series.withColumn("avg_28d", F.sum("incidents").over(w) / F.lit(float(days)))


def daily_count_anomalies(clean: DataFrame, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Category-days above mean + sigmas * population std of the preceding `days` days."""
    series = daily_category_series(clean)
    w = Window.partitionBy("category").orderBy("offense_day").rowsBetween(-days, -1)
    stats = series.select(
        "category",
        "offense_day",
        "incidents",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("incidents").over(w).alias("baseline_mean"),
        F.stddev_pop("incidents").over(w).alias("baseline_std"),
    )
    flagged = stats.where(
        (F.col("_n") == days) & (F.col("incidents") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    )
    return flagged.drop("_n")


def dense_category_month_grid(clean: DataFrame) -> DataFrame:
    """Incidents per (category, month) for every category and every month in range.

    The grid is generated from one aggregate row (the category list and the
    month range, both small) by exploding, and left-joined to the counts.
    """
    df = _periods(clean)
    counts = df.where(F.col("category").isNotNull() & F.col("offense_month").isNotNull()).groupBy(
        "category", "offense_month"
    ).agg(F.count("crime_id").alias("incidents"))
    span = df.agg(
        F.collect_set("category").alias("_cats"),
        F.min("offense_month").alias("_lo"),
        F.max("offense_month").alias("_hi"),
    ).where(F.col("_lo").isNotNull())
    grid = span.select(F.explode("_cats").alias("category"), "_lo", "_hi").select(
        "category", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("offense_month")
    )
    return grid.join(counts, ["category", "offense_month"], "left").select(
        "category", "offense_month", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def address_category_mix(clean: DataFrame, k: int = 20) -> DataFrame:
    """For the k busiest addresses, the count and share of each category at the address.

    The top addresses are found as in address_repeat_top; their rows are then
    grouped by category (a null category is a category).
    """
    top = address_repeat_top(clean, k).select("rank", "masked_address", F.col("incidents").alias("_all"))
    rows = clean.where(F.col("masked_address").isNotNull() & F.col("crime_id").isNotNull())
    per_category = rows.join(F.broadcast(top.select("masked_address")), "masked_address", "left_semi").groupBy(
        "masked_address", "category"
    ).agg(F.count(F.lit(1)).alias("incidents"))
    return per_category.join(F.broadcast(top), "masked_address").select(
        "rank", "masked_address", "category", "incidents", (F.col("incidents") / F.col("_all")).alias("share")
    )


def category_hour_profile(clean: DataFrame) -> DataFrame:
    """Incidents per category and hour of the offense time, for shift planning."""
    ts = F.col("offense_date_datetime")
    rows = clean.where(ts.isNotNull() & F.col("crime_id").isNotNull())
    return rows.groupBy("category", F.hour(ts).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))
