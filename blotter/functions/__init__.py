"""Column expressions: parsing, cleaning and time bucketing of incident fields."""

from blotter.functions.parsing import (
    CITY_MAP,
    COORDINATE_PATTERN,
    OFFENSE_TIME_PATTERN,
    cast_double,
    extract_day,
    is_malformed_coordinate,
    is_malformed_time,
    normalize_values,
    parse_coordinate,
    parse_timestamp,
    truncate_month,
)

__all__ = [
    "CITY_MAP",
    "COORDINATE_PATTERN",
    "OFFENSE_TIME_PATTERN",
    "cast_double",
    "extract_day",
    "is_malformed_coordinate",
    "is_malformed_time",
    "normalize_values",
    "parse_coordinate",
    "parse_timestamp",
    "truncate_month",
]
