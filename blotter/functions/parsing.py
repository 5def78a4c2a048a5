"""Scalar column expressions for incident fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Conversions are lenient by default (a malformed value becomes
null) and strict on request (a malformed value fails the task with its text).
Times are TIMESTAMP_NTZ: the service writes local wall-clock times without a
zone, so no session time zone may shift them across days or months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value city spellings that the cleaning step maps to the main city's name.
CITY_MAP = {"RIVERTON": "Riverton", "R": "Riverton"}

# An offense time: yyyy-MM-ddTHH:mm:ss with an optional fraction of up to six digits.
OFFENSE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
COORDINATE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(bad: Column, value: Column, what: str, raw: Column) -> Column:
    message = F.concat(F.lit(f"malformed {what}: '"), raw, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(value)


def parse_timestamp(c: str | Column, strict: bool = False) -> Column:
    """Offense text to TIMESTAMP_NTZ; text that is not a real calendar time gives null.

    The pattern check rejects other layouts (such as dd/MM/yyyy HH:mm) before
    the cast, and the cast rejects impossible dates such as February 30.
    """
    raw = _col(c)
    parsed = F.when(raw.rlike(OFFENSE_TIME_PATTERN), raw.try_cast("timestamp_ntz"))
    if strict:
        return _strict(raw.isNotNull() & parsed.isNull(), parsed, "timestamp", raw)
    return parsed


def cast_double(c: str | Column, strict: bool = False) -> Column:
    """Decimal text to DOUBLE; anything else, such as 'N/A' or '', gives null."""
    raw = _col(c)
    parsed = F.when(raw.rlike(COORDINATE_PATTERN), raw.try_cast("double"))
    if strict:
        return _strict(raw.isNotNull() & parsed.isNull(), parsed, "number", raw)
    return parsed


parse_coordinate = cast_double


def is_malformed_time(c: str | Column) -> Column:
    """True when the text is present but does not parse as an offense time."""
    raw = _col(c)
    return raw.isNotNull() & parse_timestamp(raw).isNull()


def is_malformed_coordinate(c: str | Column) -> Column:
    """True when the text is present but is not a decimal number."""
    raw = _col(c)
    return raw.isNotNull() & cast_double(raw).isNull()


def normalize_values(c: str | Column, mapping: Mapping[str, str] = CITY_MAP) -> Column:
    """Replace whole values by the mapping, case-sensitively; other values and nulls pass.

    An empty mapping leaves the column unchanged.
    """
    raw = _col(c)
    if not mapping:
        return raw
    expr = None
    for source, target in mapping.items():
        expr = (F.when if expr is None else expr.when)(raw == F.lit(source), F.lit(target))
    return expr.otherwise(raw)


def extract_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp, with no zone shift for TIMESTAMP_NTZ."""
    return F.to_date(_col(ts))


def truncate_month(ts: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


#: Other date formats by name, as the order of their day, month and year for a rewrite to ISO; a time of day may follow.
DATE_FORMATS = {"day_first": "$3-$2-$1", "month_first": "$3-$1-$2"}
_SLASHED = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}:\d{2})(:\d{2})?)?\z"


def parse_in_format(c: str, name: str) -> Column:
    """The time that a text such as `13/03/2022 17:45` names in one of DATE_FORMATS; null if it names none. Spaces around it don't matter."""
    text = F.trim(F.col(c))
    day = F.regexp_replace(text, _SLASHED, DATE_FORMATS[name])
    time = F.rpad(F.regexp_replace(text, r"^.{10} ?", ""), 8, ":00")
    clock = F.when(F.length(text) == 10, "00:00:00").otherwise(time)
    return F.when(text.rlike(_SLASHED), F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz"))
