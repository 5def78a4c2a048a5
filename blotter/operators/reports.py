"""Dashboard figures and trend reports over the published monthly counts.

They read the monthly result (one row per type and month), which is already
aggregated, so every report is a small aggregate of a small table. Windows
here partition by year or label over those aggregates, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.scalars import with_scalars

COUNT = "monthly_crime_type_count"


def _total(c: str = COUNT) -> F.Column:
    return F.sum(c).cast("bigint").alias("total")


def report_total(monthly: DataFrame) -> DataFrame:
    """One row: the sum of all monthly counts, 0 for an empty table."""
    return monthly.agg(F.coalesce(F.sum(COUNT), F.lit(0)).cast("bigint").alias("total_incidents"))


def report_category_share(monthly: DataFrame) -> DataFrame:
    """Count and share of the total per category label (a null label is a label)."""
    per_label = monthly.groupBy("crime_type_category").agg(_total())
    grand = F.sum("total").over(Window.partitionBy())
    return per_label.withColumn("share", F.try_divide(F.col("total").cast("double"), grand.cast("double")))


def dashboard_figures(monthly: DataFrame) -> DataFrame:
    """All dashboard figures as rows (figure, label, incidents, share): total, category, type and month."""
    label = {"category": F.col("crime_type_category"), "type": F.col("crime_type"), "month": F.date_format("offense_month", "yyyy-MM")}
    entries = F.explode(F.array(*[F.struct(F.lit(k).alias("figure"), v.alias("label")) for k, v in label.items()]))
    count = F.coalesce(F.sum("monthly_crime_type_count"), F.lit(0)).cast("bigint")
    figures = monthly.select(entries.alias("e"), "monthly_crime_type_count").groupBy("e.figure", "e.label").agg(count.alias("incidents"))
    total = monthly.agg(count.alias("incidents"))
    rows = figures.unionByName(total.select(F.lit("total").alias("figure"), F.lit(None).cast("string").alias("label"), "incidents"))
    rows = with_scalars(rows, total.withColumnRenamed("incidents", "_total"))
    return rows.select("figure", "label", "incidents", F.try_divide(F.col("incidents").cast("double"), F.col("_total").cast("double")).alias("share"))


def report_monthly_trend(monthly: DataFrame, year: int = 2022) -> DataFrame:
    """Monthly totals within one calendar year; months without result rows are absent."""
    in_year = monthly.where(
        (F.col("offense_month") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        & (F.col("offense_month") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    )
    return in_year.groupBy("offense_month").agg(_total())


def _ranked_top(totals: DataFrame, partition: list[str], k: int, key: str = "crime_type") -> DataFrame:
    order = [F.desc("total"), F.asc_nulls_last(key)]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def report_top_types(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k types with the highest total, ties broken by type with null last."""
    totals = monthly.groupBy("crime_type").agg(_total())
    top = totals.orderBy(F.desc("total"), F.asc_nulls_last("crime_type")).limit(k)
    return _ranked_top(top, [], k).select("rank", "crime_type", "total")


def _with_year(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("offense_month").isNotNull()).withColumn("year", F.year("offense_month"))


def top_types_per_year(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-volume types of each calendar year."""
    totals = _with_year(monthly).groupBy("year", "crime_type").agg(_total())
    return _ranked_top(totals, ["year"], k).select("year", "rank", "crime_type", "total")


def top_types_per_category(monthly: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-volume types within each category label."""
    totals = monthly.groupBy("crime_type_category", "crime_type").agg(_total())
    return _ranked_top(totals, ["crime_type_category"], k).select("crime_type_category", "rank", "crime_type", "total")


def month_totals(monthly: DataFrame) -> DataFrame:
    """Sum of the monthly counts per non-null month, with its calendar year."""
    return _with_year(monthly).groupBy("year", "offense_month").agg(_total())


def seasonal_peak_by_year(monthly: DataFrame) -> DataFrame:
    """Busiest month of every year (earliest on ties), and whether it is in summer."""
    totals = month_totals(monthly)
    w = Window.partitionBy("year").orderBy(F.desc("total"), F.asc("offense_month"))
    ranked = totals.withColumns(
        {"_pos": F.row_number().over(w), "year_total": F.sum("total").over(Window.partitionBy("year"))}
    )
    return ranked.where("_pos = 1").select(
        F.col("year").cast("int").alias("year"),
        F.col("offense_month").alias("peak_month"),
        F.col("total").alias("peak_total"),
        F.col("year_total").cast("bigint").alias("year_total"),
        F.month("offense_month").isin(6, 7, 8).alias("summer_peak"),
    )


def monthly_rank_within_year(monthly: DataFrame) -> DataFrame:
    """Rank of each month's total within its year; ties share a rank."""
    totals = month_totals(monthly)
    by_year = Window.partitionBy("year")
    return totals.select(
        "offense_month",
        "total",
        F.rank().over(by_year.orderBy(F.desc("total"))).cast("int").alias("rank_in_year"),
        F.count(F.lit(1)).over(by_year).cast("int").alias("months_in_year"),
    )


def yearly_totals(monthly: DataFrame) -> DataFrame:
    """Total per calendar year (null months form the null year) and its active types."""
    per_type = monthly.groupBy(F.year("offense_month").alias("year"), "crime_type").agg(_total())
    return per_type.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("total").cast("bigint").alias("total"),
        F.count_if(F.col("crime_type").isNotNull() & (F.col("total") > 0)).cast("bigint").alias("active_types"),
    )


def category_totals_by_year(monthly: DataFrame) -> DataFrame:
    return _with_year(monthly).groupBy("year", "crime_type_category").agg(_total())


def category_share_by_year(monthly: DataFrame) -> DataFrame:
    """Each label's share of its year's total (null when the year sums to 0)."""
    totals = category_totals_by_year(monthly)
    year_sum = F.sum("total").over(Window.partitionBy("year"))
    return totals.select(
        F.col("year").cast("int").alias("year"),
        "crime_type_category",
        "total",
        F.try_divide(F.col("total").cast("double"), year_sum.cast("double")).alias("share"),
    )


def category_year_over_year(monthly: DataFrame) -> DataFrame:
    """Each label's yearly total against the same label's total of the year before."""
    totals = category_totals_by_year(monthly)
    prev = totals.select(
        F.col("crime_type_category").alias("_label"),
        (F.col("year") + 1).alias("_year"),
        F.col("total").alias("prev_total"),
    )
    joined = totals.join(
        prev,
        totals["crime_type_category"].eqNullSafe(prev["_label"]) & (totals["year"] == prev["_year"]),
        "left",
    )
    prev_total = F.coalesce(F.col("prev_total"), F.lit(0)).cast("bigint")
    return joined.select(
        "crime_type_category",
        F.col("year").cast("int").alias("year"),
        "total",
        prev_total.alias("prev_total"),
        F.when(prev_total != 0, (F.col("total") - prev_total) / prev_total).alias("change_ratio"),
    )


def monthly_counts_vs_staffing(monthly: DataFrame, staffing: DataFrame) -> DataFrame:
    """Month totals next to sworn staffing, as incidents per hundred officers.

    One row per staffing month; the staffing table is small and the month
    totals are one row per month, so this join is of two small tables.
    """
    totals = monthly.where(F.col("offense_month").isNotNull()).groupBy("offense_month").agg(_total())
    joined = staffing.join(totals, staffing["month"] == totals["offense_month"], "left")
    incidents = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    officers = F.col("sworn_officers")
    return joined.select(
        "month",
        incidents.alias("incidents"),
        officers.alias("sworn_officers"),
        F.when(officers != 0, incidents * 100 / officers).alias("incidents_per_100_officers"),
    )


def monthly_type_share(monthly: DataFrame) -> DataFrame:
    """Each type's share of its month's total, over months that are not null."""
    rows = monthly.where(F.col("offense_month").isNotNull())
    month_sum = F.sum(COUNT).over(Window.partitionBy("offense_month"))
    return rows.select(
        "crime_type",
        "offense_month",
        COUNT,
        F.try_divide(F.col(COUNT).cast("double"), month_sum.cast("double")).alias("share"),
    )
