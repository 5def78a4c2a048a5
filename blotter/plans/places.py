"""Jobs on places: precinct workload, points for unmapped incidents, near repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import changes, places
from blotter.operators.cleaning import CLEAN_ROWS_SQL, clean_records, sql_clean_coordinate, sql_parse_time
from blotter.plans.changes import APPLY_INCIDENT_CHANGES_SQL
from blotter.sources import tables


def fill_missing_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current incidents with their own point or the usual one of their address."""
    clean = clean_records(tables.read_incident_records(spark, source_dir))
    return places.fill_missing_points(changes.apply_changes(clean, tables.read_incident_updates(spark, source_dir)))


def precinct_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incidents per hundred sworn officers of each precinct."""
    areas, staffing = (spark.read.parquet(tables.table_path(source_dir, name)) for name in ("precinct_areas", "precinct_staffing"))
    return places.precinct_rates(clean_records(tables.read_incident_records(spark, source_dir)), areas, staffing)


def minor_offense_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each precinct's work goes into vandalism and shoplifting, year by year."""
    areas, staffing = (spark.read.parquet(tables.table_path(source_dir, name)) for name in ("precinct_areas", "precinct_staffing"))
    return places.minor_offense_workload(clean_records(tables.read_incident_records(spark, source_dir)), areas, staffing)


def near_repeat_burglaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per map cell, burglaries and those followed by another close by within two weeks."""
    return places.near_repeats(tables.read_incident_records(spark, source_dir))


# -- the same results in DuckDB SQL over the raw tables ---------------------------------
FILL_MISSING_POINTS_SQL = f"""
WITH current AS (SELECT *, coord1 IS NOT NULL AND coord2 IS NOT NULL AND NOT (coord1 = 0 AND coord2 = 0) AS known, rtrim(masked_address, ' ') AS address
                 FROM ({APPLY_INCIDENT_CHANGES_SQL}))
, usual AS (SELECT address, coord1 AS lat, coord2 AS lon FROM current WHERE known AND address IS NOT NULL GROUP BY address, coord1, coord2
            QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, coord1, coord2) = 1)
SELECT crime_id, masked_address, CASE WHEN known THEN coord1 ELSE lat END AS latitude, CASE WHEN known THEN coord2 ELSE lon END AS longitude,
       CASE WHEN known THEN 'record' WHEN lat IS NOT NULL THEN 'address' ELSE 'none' END AS point_source
FROM current LEFT JOIN usual USING (address)"""

PRECINCT_RATES_SQL = CLEAN_ROWS_SQL + """
SELECT s.staffing_id, s.month, s.precinct, s.sworn_officers, count(p.crime_id) AS incidents,
       CASE WHEN s.sworn_officers <> 0 THEN count(p.crime_id) * 100.0::DOUBLE / s.sworn_officers END AS incidents_per_100_officers
FROM precinct_staffing s LEFT JOIN periods p
  ON p.offense_month = s.month AND p.crime_id IS NOT NULL
 AND EXISTS (SELECT 1 FROM precinct_areas a WHERE a.precinct = s.precinct AND a.south <= p.coord1 AND p.coord1 < a.north
                                              AND a.west <= p.coord2 AND p.coord2 < a.east)
GROUP BY 1, 2, 3, 4"""

MINOR_OFFENSE_WORKLOAD_SQL = CLEAN_ROWS_SQL + """
, located AS (SELECT a.precinct, year(offense_day) AS year, coalesce(lower(trim(category)) = 'vandalism', false)
                     OR coalesce(lower(trim(agency_crimetype_id)) = 'theft - shoplifting (misd)', false) AS minor
              FROM periods p JOIN (SELECT DISTINCT precinct FROM precinct_areas) a
                ON EXISTS (SELECT 1 FROM precinct_areas b WHERE b.precinct = a.precinct AND b.south <= p.coord1 AND p.coord1 < b.north
                                                            AND b.west <= p.coord2 AND p.coord2 < b.east)
              WHERE crime_id IS NOT NULL AND offense_day IS NOT NULL)
, counted AS (SELECT precinct, year, count(*) AS incidents, count(*) FILTER (WHERE minor) AS minor_incidents FROM located GROUP BY 1, 2)
, officers AS (SELECT precinct, year(month) AS year, avg(sworn_officers) AS sworn_officers FROM precinct_staffing GROUP BY 1, 2)
SELECT precinct, year, incidents, minor_incidents, minor_incidents / incidents::DOUBLE AS minor_share, sworn_officers,
       sworn_officers * minor_incidents / incidents::DOUBLE AS minor_officers
FROM counted LEFT JOIN officers USING (precinct, year)"""

NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH events AS (
  SELECT crime_id, {sql_parse_time()} AS t, {sql_clean_coordinate('coord1')} AS lat, {sql_clean_coordinate('coord2')} AS lon,
         min(TRY_CAST(coord1 AS DECIMAL(30, 20))) AS y, min(TRY_CAST(coord2 AS DECIMAL(30, 20))) AS x
  FROM incident_records WHERE lower(trim(category)) = 'burglary' GROUP BY ALL
), kept AS (SELECT * FROM events WHERE crime_id IS NOT NULL AND t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT CAST(floor(y * 100) AS BIGINT) AS lat_cell, CAST(floor(x * 100) AS BIGINT) AS lon_cell, count(*) AS burglaries,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM kept n WHERE n.crime_id <> e.crime_id AND n.t > e.t + INTERVAL 1 HOUR AND n.t <= e.t + INTERVAL 14 DAY
            AND abs(n.y - e.y) <= 0.002 AND abs(n.x - e.x) <= 0.002)) AS followed
FROM kept e GROUP BY 1, 2"""
