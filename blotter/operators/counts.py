"""Counts per offense type and period: the published monthly and daily tables.

The label of a group is the least non-null category (repeatable, unlike
FIRST, and always a value FIRST could return). A string min cannot live in a
fixed-width hash-aggregate buffer, so the count runs in two steps: a hash
aggregate with map-side partial counts per (type, period, category), which
collapses hot types before the shuffle, then min and sum over that small
result, which is the size of the output times the categories per type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import with_offense_periods


def agg_representative(c: str, how: str = "min") -> Column:
    """One value of a non-key column per group: the least non-null, or the first seen."""
    return F.min(c) if how == "min" else F.first(c, ignorenulls=False)


def agg_count_non_null(c: str) -> Column:
    """Number of non-null values per group, repeats included."""
    return F.count(c)


def type_period_counts(
    df: DataFrame,
    type_col: str,
    period_col: str,
    label_col: str,
    count_col: str,
) -> DataFrame:
    """(type, period, least non-null label, non-null count of count_col) per group.

    Null types and null periods form their own groups; groups whose counted
    column is always null count 0; periods without rows give no row.
    """
    partial = df.groupBy(type_col, period_col, label_col).agg(F.count(count_col).alias("_n"))
    return partial.groupBy(type_col, period_col).agg(
        F.min(label_col).alias(label_col), F.sum("_n").cast("bigint").alias("_n")
    )


def monthly_type_counts(clean: DataFrame) -> DataFrame:
    """Incidents per (type, month): the category label and the non-null crime_id count."""
    df = clean if "offense_month" in clean.columns else with_offense_periods(clean, day=False)
    counts = type_period_counts(df, "agency_crimetype_id", "offense_month", "category", "crime_id")
    return counts.select(
        F.col("agency_crimetype_id").alias("crime_type"),
        "offense_month",
        F.col("category").alias("crime_type_category"),
        F.col("_n").alias("monthly_crime_type_count"),
    )


def daily_type_counts(clean: DataFrame) -> DataFrame:
    """Incidents per (type, day): the category label and the non-null type count.

    Counting the type column means the null-type group counts 0.
    """
    df = clean if "offense_day" in clean.columns else with_offense_periods(clean, month=False)
    counts = type_period_counts(df, "agency_crimetype_id", "offense_day", "category", "agency_crimetype_id")
    return counts.select(
        "agency_crimetype_id",
        "offense_day",
        "category",
        F.col("_n").alias("daily_crimes"),
    )


def daily_order() -> list[Column]:
    """Busiest first, then type and day ascending with nulls last."""
    return [F.desc("daily_crimes"), F.asc_nulls_last("agency_crimetype_id"), F.asc_nulls_last("offense_day")]


def sort_daily_counts(daily: DataFrame, global_order: bool = True) -> DataFrame:
    """Busiest type-days first, keys as tie-breakers.

    With global_order the rows are range-partitioned into one total order;
    otherwise each partition is sorted on its own, as SQL's SORT BY does.
    """
    if global_order:
        return daily.orderBy(*daily_order())
    return daily.sortWithinPartitions(*daily_order())


def limit_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """The first n rows, after a total order when one is given (a top-n sort, no full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def with_position(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number the rows of a small ordered result from 1, keeping that order."""
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sql_temp_view(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Name a DataFrame as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)


# The monthly count as Spark SQL over a named view, grouping by ordinal.
MONTHLY_COUNTS_VIEW_SQL = """
SELECT agency_crimetype_id AS crime_type,
       trunc(offense_day, 'MM') AS offense_month,
       min(category) AS crime_type_category,
       count(crime_id) AS monthly_crime_type_count
FROM {view}
GROUP BY 1, 2
"""


# Monthly counts per type in DuckDB SQL, as a CTE named monthly over the clean rows.
MONTHLY_CTE_SQL = """, monthly AS (
  SELECT agency_crimetype_id AS crime_type, offense_month,
         min(category) AS crime_type_category,
         CAST(count(crime_id) AS BIGINT) AS monthly_crime_type_count
  FROM periods GROUP BY 1, 2
)
"""

# Daily counts per type in DuckDB SQL, as a CTE named daily over the clean rows.
DAILY_CTE_SQL = """, daily AS (
  SELECT agency_crimetype_id, offense_day, min(category) AS category,
         CAST(count(agency_crimetype_id) AS BIGINT) AS daily_crimes
  FROM periods GROUP BY 1, 2
)
"""
