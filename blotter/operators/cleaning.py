"""The cleaning step that turns raw records into the clean snapshot rows.

One output row per input row: nothing is dropped or deduplicated, and every
change is a column expression, so cleaning is a single narrow projection that
Spark pipelines into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions import parsing


def project_columns(df: DataFrame, columns: Sequence[str | Column] | str = "*", **aliases: str) -> DataFrame:
    """Select a list of columns, one column or '*', renaming through aliases (old=new)."""
    cols = [columns] if isinstance(columns, str | Column) else list(columns)
    out = df.select(*cols)
    for old, new in aliases.items():
        out = out.withColumnRenamed(old, new)
    return out


def clean_records(
    raw: DataFrame,
    city_map: Mapping[str, str] = parsing.CITY_MAP,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean raw records into the eleven clean columns, plus any `keep` columns.

    city goes through the whole-value map; coord1 and coord2 become doubles and
    offense_date_datetime the parsed offense time. Malformed values become null,
    or fail the run when strict is set.
    """
    cleaned = raw.withColumns(
        {
            "city": parsing.normalize_values("city", city_map),
            "coord1": parsing.cast_double("coord1", strict),
            "coord2": parsing.cast_double("coord2", strict),
            "offense_date_datetime": parsing.parse_timestamp("offense_date", strict),
        }
    )
    if "location" not in raw.columns:
        cleaned = cleaned.withColumn("location", F.lit(None).cast(schemas.LOCATION_TYPE))
    return cleaned.select(*schemas.CLEAN_COLUMNS, *keep)


def with_offense_periods(clean: DataFrame, day: bool = True, month: bool = True) -> DataFrame:
    """Add offense_day and/or offense_month, both DATE and null when the time is null."""
    cols = {}
    if day:
        cols["offense_day"] = parsing.extract_day("offense_date_datetime")
    if month:
        cols["offense_month"] = parsing.truncate_month("offense_date_datetime")
    return clean.withColumns(cols)


def malformed_flags(raw: DataFrame) -> DataFrame:
    """Add one boolean per convertible field: present but not convertible."""
    return raw.withColumns(
        {
            "bad_offense_date": parsing.is_malformed_time("offense_date"),
            "bad_coord1": parsing.is_malformed_coordinate("coord1"),
            "bad_coord2": parsing.is_malformed_coordinate("coord2"),
        }
    )


# DuckDB SQL fragments of the cleaning rules, used by the SQL statements that
# state what the jobs must return.
def sql_clean_city(c: str = "city") -> str:
    return f"CASE WHEN {c} IN ('RIVERTON', 'R') THEN 'Riverton' ELSE {c} END"


def sql_clean_coordinate(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def sql_parse_time(c: str = "offense_date") -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')"
        f" THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
    )


def sql_clean_select(location: str = "location") -> str:
    """The eleven clean columns computed from raw column names."""
    return (
        "crime_id, offense_date, agency_crimetype_id, "
        f"{sql_clean_city()} AS city, state, masked_address, category, "
        f"{sql_clean_coordinate('coord1')} AS coord1, {sql_clean_coordinate('coord2')} AS coord2, "
        f"{location} AS location, {sql_parse_time()} AS offense_date_datetime"
    )


# The clean rows over the raw table incident_records as a CTE named clean, and
# with offense_day and offense_month added as a CTE named periods.
CLEAN_ROWS_SQL = f"""
WITH clean AS (
  SELECT {sql_clean_select()} FROM incident_records
), periods AS (
  SELECT *, CAST(offense_date_datetime AS DATE) AS offense_day,
         CAST(date_trunc('month', offense_date_datetime) AS DATE) AS offense_month
  FROM clean
)
"""

# The clean rows themselves.
CLEAN_SNAPSHOT_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"
