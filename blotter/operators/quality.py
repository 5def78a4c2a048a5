"""Data-quality checks on the raw snapshot: profiles, quarantine and repeats.

Comparisons are exact: text case and white space matter and a null equals a
null, which is how Spark's grouping keys already behave. Repeated records
are found by grouping on all ten columns. Most records occur once, so only
those whose hash occurs again are grouped: counting hashes takes a task far
less memory than holding the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing
from blotter.schemas import RAW_RECORD_FIELDS

CONVERTED_FIELDS = ("offense_date", "coord1", "coord2")


class MalformedValuesError(ValueError):
    """A strict validation found values that cannot be converted."""


def _malformed(name: str) -> F.Column:
    if name == "offense_date":
        return parsing.is_malformed_time(name)
    return parsing.is_malformed_coordinate(name)


def validate_raw_records(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Per column: rows, nulls and values the cleaning rules cannot convert.

    One pass computes every figure; the single result row is then unpivoted
    into one row per column. A strict run fails when any value is malformed.
    """
    figures = [F.count(F.lit(1)).alias("rows")]
    for name in RAW_RECORD_FIELDS:
        figures.append(F.count_if(F.col(name).isNull()).alias(f"null__{name}"))
        bad = F.count_if(_malformed(name)) if name in CONVERTED_FIELDS else F.lit(0).cast("bigint")
        figures.append(bad.alias(f"bad__{name}"))
    wide = raw.agg(*figures)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("rows").alias("row_count"),
            F.col(f"null__{name}").alias("null_values"),
            F.col(f"bad__{name}").cast("bigint").alias("malformed_values"),
        )
        for name in RAW_RECORD_FIELDS
    ]
    long = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if strict:
        long = long.withColumn(
            "malformed_values",
            F.when(
                F.col("malformed_values") > 0,
                F.raise_error(F.concat(F.lit("malformed values in column "), F.col("column_name"))),
            ).otherwise(F.col("malformed_values")),
        )
    return long


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one malformed field, and which fields, in field order."""
    flags = F.array_compact(F.array(*[F.when(_malformed(n), F.lit(n)) for n in CONVERTED_FIELDS]))
    return raw.select(*RAW_RECORD_FIELDS, flags.alias("bad_fields")).where(F.size("bad_fields") > 0)


def quarantine_trend(raw: DataFrame) -> DataFrame:
    """Rows and malformed rows per offense month; rows without a valid date form the null month."""
    bad = _malformed("offense_date") | _malformed("coord1") | _malformed("coord2")
    month = parsing.truncate_month(parsing.parse_timestamp("offense_date"))
    counted = raw.groupBy(month.alias("offense_month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("malformed_records")
    )
    return counted.withColumn("malformed_share", F.col("malformed_records") / F.col("records"))


def quarantine_followup(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per crime id that ever arrived malformed: how often, and whether its last change repaired or deleted it."""
    bad = F.size("bad_fields") > 0
    rows = quarantine_rows(raw).where("crime_id is not null").groupBy("crime_id").agg(F.count(F.lit(1)).alias("bad_rows"))
    flags = F.array_compact(F.array(*[F.when(_malformed(n), F.lit(n)) for n in CONVERTED_FIELDS]))
    changes = updates.select("crime_id", "change_id", "change_kind", flags.alias("bad_fields")).distinct()
    changes = changes.withColumn("_bad", bad & (F.col("change_kind") == "upsert"))
    per_id = changes.groupBy("crime_id").agg(
        F.count_if("_bad").alias("bad_changes"), F.max(F.struct("change_id", "change_kind", "_bad")).alias("_last")
    )
    joined = rows.join(per_id, "crime_id", "full").where("bad_rows is not null or bad_changes > 0")
    status = F.when(F.col("_last.change_kind") == "delete", "deleted").when(~F.col("_last._bad"), "repaired").otherwise("open")
    return joined.select(
        "crime_id",
        F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
        F.coalesce("bad_changes", F.lit(0)).cast("bigint").alias("bad_changes"),
        status.alias("status"),
        F.col("_last.change_id").alias("last_change_id"),
    )


def split_repeated(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose `columns` occur once, all others); the others rarely hold a row whose hash is that of a different one."""
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    # Only the repeated hashes are held in memory; a sort-merge join would sort all records.
    once, others = (hashed.join(repeated.hint("shuffle_hash"), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once, others


def repeated_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """All rows whose `columns` occur at least twice, and rarely another one whose hash is that of a different row."""
    return split_repeated(raw, *columns)[1]


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Records (all ten columns equal) that occur at least twice, with their copies."""
    counted = repeated_rows(raw, *RAW_RECORD_FIELDS).groupBy(*RAW_RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def conflicting_crime_ids(raw: DataFrame) -> DataFrame:
    """Crime ids carried by at least two different records."""
    named = raw.where(F.col("crime_id").isNotNull())
    records = repeated_rows(named, "crime_id").groupBy(*RAW_RECORD_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = records.groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_n").cast("bigint").alias("row_count")
    )
    return per_id.where(F.col("records") >= 2)


def type_category_conflicts(raw: DataFrame) -> DataFrame:
    """Types whose rows hold two or more distinct non-null categories."""
    pairs = raw.where(F.col("agency_crimetype_id").isNotNull()).groupBy("agency_crimetype_id", "category").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_type = pairs.groupBy("agency_crimetype_id").agg(
        F.sort_array(F.collect_list("category")).alias("categories"),
        F.sum("_n").cast("bigint").alias("row_count"),
    )
    return per_type.where(F.size("categories") >= 2)


def normal_form(c: str) -> F.Column:
    """Text without leading or trailing (Unicode) white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def category_spelling_variants(raw: DataFrame) -> DataFrame:
    """Normal forms of category reached by two or more distinct exact spellings."""
    spellings = raw.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    per_form = spellings.groupBy(normal_form("category").alias("normal_form")).agg(
        F.sort_array(F.collect_list("category")).alias("spellings"),
        F.sum("_n").cast("bigint").alias("row_count"),
    )
    return per_form.where(F.size("spellings") >= 2)
