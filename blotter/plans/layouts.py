"""Physical layouts of the curated incident table.

Partitioning by month (or day) lets a filter on the period column prune whole
folders; clustering sorts the rows of each file by category so that file
statistics on category are narrow. Rows are range-partitioned on
(period, category, offense time) before the write: every task then holds a
contiguous slice, a month too large for one task is split across several, and
even a hot (month, category) pair is cut into pieces by the time column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.cleaning import with_offense_periods

#: Rows that one file of a period holds at most, about 100 MB.
ROWS_PER_FILE = 2_000_000

LAYOUTS = ("month_category", "category", "month", "none")


def _ranged(df: DataFrame, n: int | None, *cols) -> DataFrame:
    # Without an explicit count the session's shuffle partitions apply and
    # adaptive execution may coalesce small ranges into fewer, larger files.
    return df.repartitionByRange(n, *cols) if n else df.repartitionByRange(*cols)


def clustered_by_period(clean: DataFrame, period: str = "month", n: int | None = None) -> DataFrame:
    """Clean rows plus offense_<period>, ordered by (period, category) for a partitioned write."""
    col = f"offense_{period}"
    df = with_offense_periods(clean, day=period == "day", month=period == "month")
    return _ranged(df, n, col, "category", "offense_date_datetime").sortWithinPartitions(
        col, F.asc_nulls_first("category")
    )


def files_for(rows: int) -> int:
    """How many files a period with this many rows takes."""
    return max(1, -(-rows // ROWS_PER_FILE))


def _file_of_month(rows: Mapping[dt.date | None, int]) -> Column:
    """Which of its month's files a row goes to; rows of one record share a file. rows holds the number of rows of each month."""
    files = F.lit(1)
    for month, count in rows.items():
        if files_for(count) > 1:
            files = F.when(F.col("offense_month").eqNullSafe(F.lit(month)), files_for(count)).otherwise(files)
    record = F.when(F.col("crime_id").isNull(), F.xxhash64("offense_date", "masked_address")).otherwise(F.xxhash64("crime_id"))
    return F.pmod(record, files)


def packed_by_month(clean: DataFrame, rows: Mapping[dt.date | None, int]) -> DataFrame:
    """Clean rows plus offense_month, arranged so that each month is written to no more files than it needs.

    rows holds the number of rows of each month, a list bounded by the calendar. Every file is ordered by category.
    """
    dated = with_offense_periods(clean, day=False)
    return dated.repartition("offense_month", _file_of_month(rows)).sortWithinPartitions("offense_month", F.asc_nulls_first("category"))


def replaced_by_month(current: DataFrame, left: DataFrame, added: DataFrame, rows: Mapping[dt.date | None, int]) -> DataFrame:
    """Rows of the curated table without those that `left` (crime_id, offense_month), plus added clean rows, packed by month.

    Records are taken out where the rows of a file meet for the write, so no row is shuffled twice.
    """
    columns = [*schemas.CLEAN_COLUMNS, "offense_month"]
    parts = current.select(*columns, F.lit("current").alias("_kind")).unionByName(
        with_offense_periods(added, day=False).select(*columns, F.lit("added").alias("_kind"))
    ).unionByName(left.select("crime_id", "offense_month", F.lit("left").alias("_kind")), allowMissingColumns=True)
    placed = parts.withColumn("_file", _file_of_month(rows)).repartition("offense_month", "_file")
    gone = F.max(F.col("_kind") == "left").over(Window.partitionBy("offense_month", "_file", "crime_id"))
    kept = placed.withColumn("_gone", gone).where("_kind = 'added' or (_kind = 'current' and not _gone)")
    return kept.select(*columns).sortWithinPartitions("offense_month", F.asc_nulls_first("category"))


def replaced_in_place(current: DataFrame, left: DataFrame, added: DataFrame) -> DataFrame:
    """As replaced_by_month for few records: kept rows stay where they are read, and added ones get files of their own.

    left (crime_id) is sent to every task, so the rows of the table aren't shuffled at all.
    """
    columns = [*schemas.CLEAN_COLUMNS, "offense_month"]
    kept = current.join(F.broadcast(left.select("crime_id").distinct()), "crime_id", "left_anti")
    new = with_offense_periods(added, day=False).repartition("offense_month")
    return kept.select(*columns).unionByName(new.select(*columns)).sortWithinPartitions("offense_month", F.asc_nulls_first("category"))


def lay_out(clean: DataFrame, layout: str, n: int | None = None) -> tuple[DataFrame, list[str]]:
    """Rows arranged for one of the four compared layouts, and its partition columns."""
    if layout == "month_category":
        return clustered_by_period(clean, "month", n), ["offense_month"]
    if layout == "category":
        df = _ranged(clean, n, "category", "offense_date_datetime")
        return df.sortWithinPartitions(F.asc_nulls_first("category")), []
    if layout == "month":
        df = with_offense_periods(clean, day=False)
        return _ranged(df, n, "offense_month", "offense_date_datetime"), ["offense_month"]
    if layout == "none":
        return clean, []
    raise ValueError(f"unknown layout {layout!r}; expected one of {', '.join(LAYOUTS)}")
