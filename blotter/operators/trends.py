"""Corrections that make the trend readable: seasons taken out, and reports that are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import extract_day, parse_timestamp
from blotter.operators.cleaning import with_offense_periods


def seasonally_adjusted(clean: DataFrame) -> DataFrame:
    """Incidents per category and month, with trend, seasonal factor and the count divided by that factor.

    The trend is a centred average over a year. A month name's factor says how far its counts usually lie from
    the trend; the twelve factors of a category average 1. Rows are counted before any window, so windows
    see one row per category and month. Categories that differ in case or outer spaces are one.
    """
    rows = with_offense_periods(clean, day=False).where("crime_id is not null and category is not null and offense_month is not null")
    counts = rows.groupBy(F.upper(F.trim("category")).alias("category"), "offense_month").agg(F.count(F.lit(1)).alias("n"))
    months = F.explode(F.sequence(F.min("offense_month"), F.max("offense_month"), F.expr("interval 1 month")))
    grid = counts.groupBy("category").agg(months.alias("offense_month")).join(counts, ["category", "offense_month"], "left")
    grid = grid.select("category", "offense_month", F.coalesce("n", F.lit(0)).cast("bigint").alias("incidents"))
    around = lambda k: Window.partitionBy("category").orderBy("offense_month").rowsBetween(-k, k)
    trend = F.when(F.count("incidents").over(around(6)) == 13, (F.sum("incidents").over(around(6)) + F.sum("incidents").over(around(5))) / 24.0)
    grid = grid.withColumn("trend", trend).withColumn("name", F.month("offense_month"))
    raw = grid.where("trend > 0").groupBy("category", "name").agg(F.avg(F.col("incidents") / F.col("trend")).alias("raw"))
    year = Window.partitionBy("category")
    factors = raw.select("category", "name", F.when(F.count("raw").over(year) == 12, F.try_divide("raw", F.avg("raw").over(year))).alias("seasonal_factor"))
    return grid.join(factors, ["category", "name"], "left").select(
        "category", "offense_month", "incidents", "trend", "seasonal_factor", F.try_divide(F.col("incidents").cast("double"), "seasonal_factor").alias("adjusted")
    )


def expected_late_reports(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per offense day of the feed's period, the new incidents reported so far and those expected in the end.

    Days that are further back show by how much the reports of a day grow from its k-th to its next day. The
    latest days are raised by the growth that still lies ahead of them. A record is new if the snapshot lacks
    its id, and its first upsert counts. After the first aggregate, rows are days and delays.
    """
    day = F.to_date("updated_at")
    span = updates.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    first_upsert = F.min_by(F.struct("offense_date", "updated_at"), "change_id").alias("r")
    new = updates.where("change_kind = 'upsert' and crime_id is not null").join(raw.select("crime_id"), "crime_id", "left_anti")
    reports = new.groupBy("crime_id").agg(first_upsert).select(extract_day(parse_timestamp("r.offense_date")).alias("offense_day"), F.to_date("r.updated_at").alias("report_day"))
    counts = (
        reports.join(F.broadcast(span)).where("first <= offense_day and offense_day <= report_day")
        .groupBy("offense_day", "first", "last", F.date_diff("report_day", "offense_day").alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    )
    # A day's reports with delay d are among those of its k-th day for every k >= d that the feed has seen to the next day.
    known = F.date_diff("last", "offense_day") - 1
    seen = counts.where(F.greatest(F.col("delay") - 1, F.lit(0)) <= known).withColumn("k", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), known)))
    growth = seen.groupBy("k").agg(F.try_divide(F.sum("n").cast("double"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")))).alias("f"))
    growth = growth.where("f is not null").agg(F.collect_list(F.struct("k", "f")).alias("growth"))  # an entry per day of the feed
    days = counts.groupBy("offense_day", "last").agg(F.sum("n").alias("reported")).join(F.broadcast(growth))
    ahead = F.filter("growth", lambda g: g["k"] >= F.date_diff("last", "offense_day"))
    expected = F.aggregate(F.array_sort(ahead), F.col("reported").cast("double"), lambda total, g: total * g["f"])
    return days.select("offense_day", "reported", expected.alias("expected"), (expected - F.col("reported")).alias("still_missing"))
