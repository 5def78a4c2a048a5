"""Give records whose offense date is written in another format their time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import DATE_FORMATS, parse_in_format
from blotter.operators import changes
from blotter.operators.cleaning import clean_records
from blotter.operators.counts import monthly_type_counts
from blotter.plans.changes import APPLY_INCIDENT_CHANGES_SQL
from blotter.plans.lake import Lake
from blotter.sources import tables

log = logging.getLogger(__name__)


def likely_format(texts: DataFrame, column: str) -> str | None:
    """The format that most texts fit, or None on a tie, which is logged."""
    fits = texts.agg(*[F.count(parse_in_format(column, name)).alias(name) for name in DATE_FORMATS]).first().asDict()
    most = [name for name, n in fits.items() if n == max(fits.values())]
    if len(most) > 1:
        log.warning("%s fits several date formats equally well: %s", column, fits)
        return None
    return most[0]


def repair_offense_dates(spark: SparkSession, source_dir: str, date_format: str | None = None) -> DataFrame:
    """Current records whose date could not be read, with their time in the given or else the likely format.

    The monthly counts with the repaired records are written next to it, as the table repaired_monthly_counts.
    """
    lake = Lake(spark)
    merged = changes.apply_changes(clean_records(tables.read_incident_records(spark, source_dir)), tables.read_incident_updates(spark, source_dir))
    unread = F.col("offense_date").isNotNull() & F.col("offense_date_datetime").isNull()
    date_format = date_format or likely_format(merged.where(unread), "offense_date")
    time = parse_in_format("offense_date", date_format) if date_format else F.lit(None).cast("timestamp_ntz")
    whole = merged.withColumn("offense_date_datetime", F.when(unread, time).otherwise(F.col("offense_date_datetime")))
    lake.publish(monthly_type_counts(whole), "repaired_monthly_counts")
    repaired = merged.where(unread).select("crime_id", "offense_date", time.alias("repaired_datetime"))
    return repaired.withColumn("date_format", F.when(F.col("repaired_datetime").isNotNull(), F.lit(date_format)))


# -- the same result in DuckDB SQL over the raw tables ----------------------------------
REPAIR_OFFENSE_DATES_SQL = f"""
WITH unread AS (SELECT crime_id, offense_date, trim(offense_date, ' ') AS t FROM ({APPLY_INCIDENT_CHANGES_SQL})
                WHERE offense_date IS NOT NULL AND offense_date_datetime IS NULL)
, parts AS (SELECT *, regexp_full_match(t, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') AS slashed,
                   CASE WHEN length(t) = 10 THEN ' 00:00:00' WHEN length(t) = 16 THEN t[11:16] || ':00' ELSE t[11:19] END AS clock FROM unread)
, times AS (SELECT crime_id, offense_date,
                   CASE WHEN slashed THEN TRY_CAST(t[7:10] || '-' || t[4:5] || '-' || t[1:2] || clock AS TIMESTAMP) END AS day_first,
                   CASE WHEN slashed THEN TRY_CAST(t[7:10] || '-' || t[1:2] || '-' || t[4:5] || clock AS TIMESTAMP) END AS month_first FROM parts)
, likely AS (SELECT CASE WHEN count(day_first) > count(month_first) THEN 'day_first' WHEN count(day_first) < count(month_first) THEN 'month_first' END AS f FROM times)
, repaired AS (SELECT crime_id, offense_date, CASE f WHEN 'day_first' THEN day_first WHEN 'month_first' THEN month_first END AS repaired_datetime, f FROM times, likely)
SELECT crime_id, offense_date, repaired_datetime, CASE WHEN repaired_datetime IS NOT NULL THEN f END AS date_format FROM repaired"""
