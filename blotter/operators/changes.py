"""The change feed: deduplication, merge into the snapshot, and audits of it.

A change is identified by change_id; a redelivered change is an identical
copy, so every operator here either groups by change_id or picks maxima that
copies cannot change. The last change of a record is the one with the largest
change_id whatever the arrival order, found with a partial aggregate per
crime_id. Joins between the snapshot and the feed are equi-joins on crime_id,
left to Spark's planner (and, with adaptive execution, its skew-join split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.parsing import parse_timestamp
from blotter.operators.cleaning import clean_records, with_offense_periods
from blotter.operators.counts import monthly_type_counts
from blotter.operators.quality import split_repeated

#: Records that are few enough to be sent to every task, about 100 MB of ids.
FEW_RECORDS = 2_000_000


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change_id; redelivered copies are identical, so any copy will do."""
    return updates.dropDuplicates(["change_id"])


def last_changes(updates: DataFrame) -> DataFrame:
    """Per crime_id, the change with the largest change_id, as flat columns.

    Only records with several changes are grouped: a group's texts take a sort of the rows, and most records change once.
    """
    fields = ["change_id", "updated_at", "change_kind", *schemas.CHANGE_RECORD_FIELDS]
    once, repeated = split_repeated(updates.select("crime_id", *fields), "crime_id")
    latest = repeated.groupBy("crime_id").agg(F.max(F.struct(*fields)).alias("c"))
    return once.unionByName(latest.select("crime_id", *[F.col(f"c.{f}").alias(f) for f in fields]))


def pending_changes(updates: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Distinct changes not yet applied, with the day of their run and whether a newer change supersedes them.

    A change is superseded if a change of the same record with a larger change_id was applied
    before or belongs to an earlier or the same run_day.
    """
    pending = distinct_changes(updates).withColumn("run_day", F.to_date("updated_at"))
    so_far = Window.partitionBy("crime_id").orderBy("run_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max("change_id").over(so_far)
    if applied is None:
        return pending.withColumn("superseded", newest > F.col("change_id"))
    stored = applied.groupBy("crime_id").agg(F.max("change_id").alias("stored"))
    pending = pending.join(applied.select("change_id"), "change_id", "left_anti").join(stored, "crime_id", "left")
    return pending.withColumn("superseded", F.greatest(newest, "stored") > F.col("change_id")).drop("stored")


def daily_effects(pending: DataFrame, current: DataFrame) -> DataFrame:
    """Per run_day: changes, records added to and removed from the current rows, and the largest change_id (mark)."""
    known = current.select("crime_id").join(pending.select("crime_id").distinct(), "crime_id", "left_semi").distinct()
    rows = pending.join(known.withColumn("known", F.lit(True)), "crime_id", "left")
    earlier = Window.partitionBy("crime_id").orderBy("run_day", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    present = F.when(~F.col("superseded"), F.col("change_kind") == "upsert")
    rows = rows.select(
        "run_day",
        "change_id",
        present.alias("present"),
        F.coalesce(F.last(present, ignorenulls=True).over(earlier), "known", F.lit(False)).alias("was_present"),
    )
    return rows.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("present") & ~F.col("was_present")).alias("added"),
        F.count_if(~F.col("present") & F.col("was_present")).alias("removed"),
        F.max("change_id").alias("mark"),
    )


def clean_change_values(changes: DataFrame) -> DataFrame:
    """Change values cleaned by the snapshot rules, with location null."""
    return clean_records(changes.select("crime_id", *schemas.CHANGE_RECORD_FIELDS))


def apply_changes(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into clean snapshot rows by crime_id.

    Snapshot rows whose crime_id is null or absent from the feed are kept as
    they are (repeats included); every crime_id whose last change is an
    upsert gets exactly one row with that change's cleaned values; a last
    change that is a delete removes the record.
    """
    last = last_changes(updates)
    ids = updates.select("crime_id").distinct()
    if updates.count() > FEW_RECORDS:
        # The planner goes by the size of compressed files, so it would send too many ids to every task.
        ids = ids.hint("shuffle_hash")
    kept = snapshot.join(ids, "crime_id", "left_anti").withColumn("last_change_id", F.lit(None).cast("bigint"))
    upserts = last.where(F.col("change_kind") == "upsert").select(
        "crime_id", *schemas.CHANGE_RECORD_FIELDS, F.col("change_id").alias("last_change_id")
    )
    changed = clean_records(upserts, keep=["last_change_id"])
    cols = schemas.CLEAN_COLUMNS + ["last_change_id"]
    return kept.select(*cols).unionByName(changed.select(*cols))


def touched_months(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Offense months whose counts the feed can change (a null month included)."""
    feed_ids = updates.select("crime_id").distinct()
    old = with_offense_periods(snapshot.join(feed_ids, "crime_id", "left_semi"), day=False).select("offense_month")
    upserts = updates.where(F.col("change_kind") == "upsert")
    new = with_offense_periods(clean_change_values(upserts), day=False).select("offense_month")
    return old.unionByName(new).distinct()


def orphan_deletes(snapshot_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Deletes of records unknown at that point: not in the snapshot, never upserted before."""
    deletes = distinct_changes(updates.where(F.col("change_kind") == "delete")).select(
        "change_id", "crime_id", "updated_at"
    )
    known = snapshot_raw.select("crime_id").where(F.col("crime_id").isNotNull()).distinct()
    unknown = deletes.join(known, "crime_id", "left_anti")
    upserts = updates.where(F.col("change_kind") == "upsert").groupBy(F.col("crime_id").alias("_id")).agg(
        F.min("change_id").alias("_first_upsert")
    )
    cond = (unknown["crime_id"] == upserts["_id"]) & (upserts["_first_upsert"] < unknown["change_id"])
    return unknown.join(upserts, cond, "left_anti").select("change_id", "crime_id", "updated_at")


def correction_history(snapshot_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per changed record: number of changes, first and last update, final kind, snapshot presence."""
    per_id = updates.groupBy("crime_id").agg(
        F.count_distinct("change_id").alias("changes"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
        F.max_by("change_kind", "change_id").alias("last_change"),
    )
    known = snapshot_raw.select("crime_id").where(F.col("crime_id").isNotNull()).distinct()
    flagged = per_id.join(known.withColumn("in_snapshot", F.lit(True)), "crime_id", "left")
    return flagged.select(
        "crime_id",
        "changes",
        "first_update",
        "last_update",
        "last_change",
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
    )


def days_between(start: str, end: str) -> F.Column:
    """Whole days from start to end, rounded down (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def report_lateness_profile(updates: DataFrame) -> DataFrame:
    """Changes per whole day of lateness between offense and feed arrival."""
    upserts = distinct_changes(updates.where(F.col("change_kind") == "upsert"))
    timed = upserts.withColumn("_t", parse_timestamp("offense_date")).where(F.col("_t").isNotNull())
    return timed.groupBy(days_between("_t", "updated_at").alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("changes")
    )


HISTORY_COLUMNS = [
    "crime_id",
    "change_id",
    "updated_at",
    "change_kind",
    "agency_crimetype_id",
    "category",
    "masked_address",
    "offense_date_datetime",
]


def history_change_rows(batch: DataFrame) -> DataFrame:
    """One version-log row per distinct change of a batch, its values cleaned."""
    return distinct_changes(batch).select(
        "crime_id",
        "change_id",
        "updated_at",
        "change_kind",
        "agency_crimetype_id",
        "category",
        "masked_address",
        parse_timestamp("offense_date").alias("offense_date_datetime"),
    )


def history_base_rows(current: DataFrame, ids: DataFrame) -> DataFrame:
    """Version-0 log rows: the current clean rows of the given crime ids (repeats kept)."""
    return current.join(ids, "crime_id", "left_semi").select(
        "crime_id",
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit("snapshot").alias("change_kind"),
        "agency_crimetype_id",
        "category",
        "masked_address",
        "offense_date_datetime",
    )


def history_rows(current: DataFrame, batch: DataFrame, known_ids: DataFrame | None = None) -> DataFrame:
    """Rows to append to the version log for one batch of changes.

    Each distinct change becomes one row with its values cleaned; a record
    first seen in this batch (not among known_ids) also gets its current
    clean rows as version-0 rows, with null change_id and updated_at.
    """
    ids = batch.select("crime_id").distinct()
    if known_ids is not None:
        ids = ids.join(known_ids, "crime_id", "left_anti")
    return history_base_rows(current, ids).unionByName(history_change_rows(batch))


def versions_from_history(log: DataFrame) -> DataFrame:
    """Version history with validity intervals, derived from an append-only version log.

    Version 0 is each snapshot row of the record (repeats kept); versions
    1, 2, ... are its distinct changes in change_id order. A version is valid
    from its updated_at until the next version's; deletes carry null values.
    Intervals are derived when read, so appending a change never rewrites an
    earlier row.
    """
    changes = log.where(F.col("change_id").isNotNull()).dropDuplicates(["change_id"])
    by_id = Window.partitionBy("crime_id").orderBy("change_id")
    versions = changes.select(
        "crime_id",
        F.row_number().over(by_id).cast("int").alias("version"),
        "change_id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_id).alias("valid_to"),
        (F.col("change_kind") == "delete").alias("is_deleted"),
        "agency_crimetype_id",
        "category",
        "masked_address",
        "offense_date_datetime",
    )
    first_update = changes.groupBy("crime_id").agg(F.min_by("updated_at", "change_id").alias("valid_to"))
    base = log.where(F.col("change_id").isNull()).join(first_update, "crime_id").select(
        "crime_id",
        F.lit(0).alias("version"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
        F.lit(False).alias("is_deleted"),
        "agency_crimetype_id",
        "category",
        "masked_address",
        "offense_date_datetime",
    )
    return base.unionByName(versions)


def incident_versions(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Version history of every record in the feed, from the snapshot and the whole feed."""
    return versions_from_history(history_rows(snapshot, updates))


def month_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("offense_month").agg(F.sum("monthly_crime_type_count").cast("bigint").alias("total"))


def month_revisions(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Per month (null included): total before and after the feed, and the difference."""
    before = month_totals(monthly_type_counts(snapshot)).withColumnRenamed("total", "before_total")
    after = month_totals(monthly_type_counts(apply_changes(snapshot, updates).drop("last_change_id")))
    after = after.select(F.col("offense_month").alias("_m"), F.col("total").alias("after_total"))
    joined = before.join(after, before["offense_month"].eqNullSafe(after["_m"]), "full")
    b = F.coalesce("before_total", F.lit(0)).cast("bigint")
    a = F.coalesce("after_total", F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce("offense_month", "_m").alias("offense_month"),
        b.alias("before_total"),
        a.alias("after_total"),
        (a - b).alias("difference"),
    )
