"""The change feed read as a stream.

Feed files are picked up from a folder through a declared schema; a file is never changed once it is there. Each
source folder has one lasting checkpoint, so a later call reads only the files that came since. Changes may arrive after later
ones and may arrive twice. The monthly counts keep the last change of each record next to them and apply only newer ones, so
that stream needs no state of its own. Sinks are idempotent per epoch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.parsing import parse_timestamp
from blotter.operators.changes import days_between
from blotter.operators.places import near_repeat_alerts, place_reports
from blotter.plans import changes
from blotter.plans.lake import Lake
from blotter.sources import tables

FEED_FILES = "incident_updates*.parquet"
HOURLY = "hourly_changes"
HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, change_kind string, changes bigint"
LATE = "late_reports"
ALERTS = "near_repeat_alerts"
ALERTS_SCHEMA = "change_id bigint, crime_id string, updated_at timestamp_ntz, offense_date_datetime timestamp_ntz, masked_address string, coord1 double, coord2 double"


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of change rows from the feed files, or table folders, of a folder, in the declared schema."""
    reader = spark.readStream.schema(schemas.UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")  # a match may be a file or a folder of part files


def stream_folder(lake: Lake, job: str, source_dir: str) -> str:
    """The lasting folder of a job's stream over one source folder."""
    return f"{lake.root}/_streams/{job}/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _epoch_label(epoch: int) -> str:
    return f"stream-epoch-{epoch:010d}"


def apply_stream_batch(lake: Lake):
    """foreachBatch sink: merge one epoch's changes; an epoch already committed is skipped."""

    def apply(batch: DataFrame, epoch: int) -> None:
        commit = changes.last_commit(lake)
        if commit is None:
            raise RuntimeError("no committed baseline for the stream to update")
        if commit.batch.startswith("stream-epoch-") and commit.batch >= _epoch_label(epoch):
            changes.show(lake, commit)
            return
        batch.persist()
        try:
            if not batch.isEmpty():
                changes.apply_increment(lake, commit, batch, _epoch_label(epoch), record_history=False)
        finally:
            batch.unpersist()

    return apply


def run_monthly_counts_stream(
    lake: Lake, folder: str, checkpoint: str, file_glob: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> None:
    """Process every feed file available now into the published monthly counts."""
    query = (
        read_feed_stream(lake.spark, folder, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(apply_stream_batch(lake))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the monthly counts current from the streamed feed; the first call starts from the snapshot."""
    lake = Lake(spark, job="streaming_monthly_counts")
    commit = changes.continue_or_start(spark, source_dir, lake, rows_later=True)
    run_monthly_counts_stream(lake, source_dir, f"{stream_folder(lake, 'monthly_counts', source_dir)}-{commit.baseline}")
    changes.merged_commit(lake)  # a stream without a change writes no rows
    return changes.committed_counts(lake)


def hourly_change_counts(stream: DataFrame) -> DataFrame:
    """Distinct changes per one-hour window of updated_at and change kind."""
    deduped = stream.dropDuplicates(["change_id"])
    return deduped.groupBy(F.window("updated_at", "1 hour"), "change_kind").agg(F.count(F.lit(1)).alias("changes"))


def streaming_hourly_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arriving changes per hour and kind from the streamed feed; a later call goes on from the stored state."""
    lake = Lake(spark)
    folder = stream_folder(lake, HOURLY, source_dir)
    name = f"{HOURLY}_{folder.rsplit('/', 1)[1]}"

    def publish(batch: DataFrame, epoch: int) -> None:
        flat = batch.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "change_kind", "changes"
        )
        lake.register(HOURLY, lake.write_version(flat, name), HOURLY_SCHEMA)

    query = (
        hourly_change_counts(read_feed_stream(spark, source_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", folder)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(lake.latest_version(name))


def late_reports(stream: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Distinct upserts whose offense lies more than threshold_days before updated_at."""
    upserts = stream.dropDuplicates(["change_id"]).where(F.col("change_kind") == "upsert")
    timed = upserts.withColumn("offense_date_datetime", parse_timestamp("offense_date"))
    late = F.timestamp_diff("MICROSECOND", F.col("offense_date_datetime"), F.col("updated_at")) > threshold_days * 86_400_000_000
    return timed.where(F.col("offense_date_datetime").isNotNull() & late).select(
        "change_id",
        "crime_id",
        "updated_at",
        "offense_date_datetime",
        "agency_crimetype_id",
        days_between("offense_date_datetime", "updated_at").alias("days_late"),
    )


def streaming_late_reports(spark: SparkSession, source_dir: str, threshold_days: int = 30) -> DataFrame:
    """Append flagged late reports from the streamed feed to an output table; a later call adds those of new files."""
    lake = Lake(spark)
    out = f"{stream_folder(lake, LATE, source_dir)}-{threshold_days}"
    flagged = late_reports(read_feed_stream(spark, source_dir), threshold_days)
    query = (
        flagged.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    lake.register(LATE, out, flagged.schema)
    return spark.read.schema(flagged.schema).parquet(out)


def alert_batch(known: DataFrame, folder: str):
    """foreachBatch sink: append the alerts that a batch of changes gives rise to, and keep its burglary reports.

    A change may arrive before one with a smaller change_id, so kept reports are also tested against new ones. What is in the
    folder's tables already is not appended again, so a batch that is repeated after a failure adds only what is missing.
    """
    spark = known.sparkSession
    reports, alerts = f"{folder}/reports", f"{folder}/alerts"

    def apply(batch: DataFrame, epoch: int) -> None:
        new = place_reports(batch.where("change_kind = 'upsert'")).dropDuplicates(["change_id"]).persist()
        try:
            for path, schema in ((reports, new.schema), (alerts, ALERTS_SCHEMA)):
                spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            kept, sent = spark.read.schema(new.schema).parquet(reports), spark.read.schema(ALERTS_SCHEMA).parquet(alerts)
            found = near_repeat_alerts(new, known.unionByName(kept).unionByName(new)).unionByName(near_repeat_alerts(kept, new))
            found.dropDuplicates(["change_id"]).join(sent.select("change_id"), "change_id", "left_anti").write.mode("append").parquet(alerts)
            new.join(kept.select("change_id"), "change_id", "left_anti").write.mode("append").parquet(reports)
        finally:
            new.unpersist()

    return apply


def streaming_near_repeat_alerts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for recent burglaries that follow another one close by, as reports stream in; a later call adds those of new files."""
    lake = Lake(spark)
    folder = stream_folder(lake, ALERTS, source_dir)
    snapshot = tables.read_incident_records(spark, source_dir)
    known = place_reports(snapshot.withColumns({"change_id": F.lit(None).cast("bigint"), "updated_at": F.lit(None).cast("timestamp_ntz")}))
    query = (
        read_feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(alert_batch(known, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    lake.register(ALERTS, f"{folder}/alerts", ALERTS_SCHEMA)
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{folder}/alerts")


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
STREAMING_MONTHLY_COUNTS_SQL = changes.MERGED_MONTHLY_COUNTS_SQL

STREAMING_HOURLY_CHANGES_SQL = """
SELECT date_trunc('hour', updated_at) AS window_start, date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
       change_kind, count(DISTINCT change_id) AS changes
FROM incident_updates GROUP BY 1, 2, 3"""

STREAMING_LATE_REPORTS_SQL = f"""
SELECT change_id, crime_id, updated_at, t AS offense_date_datetime, agency_crimetype_id,
       CAST(floor((epoch_us(updated_at) - epoch_us(t)) / 86400000000.0) AS BIGINT) AS days_late
FROM (SELECT DISTINCT change_id, crime_id, updated_at, agency_crimetype_id, {changes.sql_parse_time()} AS t
      FROM incident_updates WHERE change_kind = 'upsert')
WHERE t IS NOT NULL AND epoch_us(updated_at) - epoch_us(t) > 30 * 86400000000"""


STREAMING_NEAR_REPEAT_ALERTS_SQL = f"""
WITH reports AS (
  SELECT DISTINCT change_id, crime_id, updated_at, {changes.sql_parse_time()} AS t, masked_address, {changes.sql_clean_coordinate('coord1')} AS lat,
         {changes.sql_clean_coordinate('coord2')} AS lon, TRY_CAST(coord1 AS DECIMAL(30, 20)) AS y, TRY_CAST(coord2 AS DECIMAL(30, 20)) AS x
  FROM (SELECT change_id, crime_id, updated_at, offense_date, masked_address, category, coord1, coord2 FROM incident_updates WHERE change_kind = 'upsert'
        UNION ALL SELECT NULL, crime_id, NULL, offense_date, masked_address, category, coord1, coord2 FROM incident_records)
  WHERE lower(trim(category)) = 'burglary'
), kept AS (SELECT * FROM reports WHERE crime_id IS NOT NULL AND t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT change_id, crime_id, updated_at, t AS offense_date_datetime, masked_address, lat AS coord1, lon AS coord2 FROM kept n
WHERE change_id IS NOT NULL AND t <= updated_at AND t >= updated_at - INTERVAL 14 DAY AND EXISTS (
  SELECT 1 FROM kept e WHERE e.crime_id <> n.crime_id AND (e.change_id IS NULL OR e.change_id < n.change_id) AND n.t > e.t + INTERVAL 1 HOUR
     AND n.t <= e.t + INTERVAL 14 DAY AND abs(n.y - e.y) <= 0.002 AND abs(n.x - e.x) <= 0.002)"""
