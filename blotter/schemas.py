"""Declared schemas of the raw, clean, curated and published incident tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Nested point as the open-data service delivers it; human_address is JSON text.
LOCATION_TYPE = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("human_address", T.StringType()),
    ]
)

# Ten fields requested from the service, in the order the snapshot files hold them.
RAW_RECORD_FIELDS = [
    "crime_id",
    "offense_date",
    "agency_crimetype_id",
    "city",
    "state",
    "coord1",
    "coord2",
    "masked_address",
    "location",
    "category",
]

RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(name, LOCATION_TYPE if name == "location" else T.StringType())
        for name in RAW_RECORD_FIELDS
    ]
)

# Clean snapshot: the eleven fields the aggregation job declares.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("crime_id", T.StringType()),
        T.StructField("offense_date", T.StringType()),
        T.StructField("agency_crimetype_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("masked_address", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("coord1", T.DoubleType()),
        T.StructField("coord2", T.DoubleType()),
        T.StructField("location", LOCATION_TYPE),
        T.StructField("offense_date_datetime", T.TimestampNTZType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# The notebook's ten-field read schema: the clean fields without location.
NOTEBOOK_SCHEMA = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name != "location"])

CURATED_MONTH_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("offense_month", T.DateType())])
CURATED_DAY_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("offense_day", T.DateType())])

# Record fields carried by every change of the feed (a full image, without location).
CHANGE_RECORD_FIELDS = [
    "offense_date",
    "agency_crimetype_id",
    "city",
    "state",
    "coord1",
    "coord2",
    "masked_address",
    "category",
]

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("crime_id", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in CHANGE_RECORD_FIELDS]
)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STAFFING_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("sworn_officers", T.LongType()),
        T.StructField("civilian_staff", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

MONTHLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("crime_type", T.StringType()),
        T.StructField("offense_month", T.DateType()),
        T.StructField("crime_type_category", T.StringType()),
        T.StructField("monthly_crime_type_count", T.LongType()),
    ]
)

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("agency_crimetype_id", T.StringType()),
        T.StructField("offense_day", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("daily_crimes", T.LongType()),
    ]
)


def ddl(schema: T.StructType | str) -> str:
    """Column list of a schema in SQL DDL form, for CREATE TABLE statements."""
    if isinstance(schema, str):
        return schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
