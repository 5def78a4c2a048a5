"""Where incidents happen: precinct workload, points for unmapped incidents and repeats close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing
from blotter.operators.quality import normal_form

#: Grid cells per degree that bring incidents and precinct boxes together.
AREA_CELLS = 20


def has_point(latitude: str = "coord1", longitude: str = "coord2") -> Column:
    """True when both coordinates are known and not both 0, which stands for an unknown point."""
    lat, lon = F.col(latitude), F.col(longitude)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def fill_missing_points(clean: DataFrame) -> DataFrame:
    """Every row with its own point or else the usual point of its address.

    The usual point is the one most rows of the address have; ties go to the lowest latitude, then
    longitude. Blanks at the end of an address do not matter.
    """
    rows = clean.select("crime_id", "masked_address", "coord1", "coord2", F.rtrim("masked_address").alias("_address"))
    rows = rows.withColumn("_known", F.coalesce(has_point(), F.lit(False)))
    counted = rows.where(F.col("_known") & F.col("_address").isNotNull()).groupBy("_address", "coord1", "coord2").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("_address").agg(F.min(F.struct((-F.col("n")).alias("n"), "coord1", "coord2")).alias("_usual"))
    source = F.when(F.col("_known"), "record").when(F.col("_usual").isNotNull(), "address").otherwise("none")
    return rows.join(usual, "_address", "left").select(
        "crime_id",
        "masked_address",
        F.when(F.col("_known"), F.col("coord1")).otherwise(F.col("_usual.coord1")).alias("latitude"),
        F.when(F.col("_known"), F.col("coord2")).otherwise(F.col("_usual.coord2")).alias("longitude"),
        source.alias("point_source"),
    )


def _cells(low: str, high: str) -> Column:
    first, last = (F.floor(F.col(c) * AREA_CELLS) for c in (low, high))
    return F.explode(F.sequence(first, last))


def in_precincts(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Each point (coord1, coord2 and more columns) with every precinct it lies in, once per precinct.

    The boxes are cut into grid cells so that the join has an equality.
    """
    points = points.withColumns({"lat_cell": F.floor(F.col("coord1") * AREA_CELLS), "lon_cell": F.floor(F.col("coord2") * AREA_CELLS)})
    boxes = areas.where("south < north and west < east").withColumn("lat_cell", _cells("south", "north"))
    boxes = boxes.withColumn("lon_cell", _cells("west", "east")).select("precinct", "south", "north", "west", "east", "lat_cell", "lon_cell")
    inside = points.join(boxes, ["lat_cell", "lon_cell"]).where("south <= coord1 and coord1 < north and west <= coord2 and coord2 < east")
    return inside.drop("south", "north", "west", "east", "lat_cell", "lon_cell").distinct()


def precinct_rates(clean: DataFrame, areas: DataFrame, staffing: DataFrame) -> DataFrame:
    """Per staffing row, the incidents in its precinct and month, and their rate per hundred sworn officers.

    Incidents are counted per point and month before they meet the precinct boxes. A point in two boxes of one
    precinct counts once.
    """
    points = (
        clean.where("crime_id is not null and coord1 is not null and coord2 is not null and offense_date_datetime is not null")
        .groupBy("coord1", "coord2", parsing.truncate_month("offense_date_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counted = in_precincts(points, areas).groupBy("precinct", "month").agg(F.sum("n").alias("incidents"))
    rows = staffing.join(counted, ["precinct", "month"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("bigint"))
    rate = F.try_divide(F.col("incidents") * F.lit(100.0), F.col("sworn_officers").cast("double"))
    return rows.select("staffing_id", "month", "precinct", "sworn_officers", "incidents", rate.alias("incidents_per_100_officers"))


def minor_offense_workload(clean: DataFrame, areas: DataFrame, staffing: DataFrame) -> DataFrame:
    """Per precinct and year, the share of vandalism and shoplifting misdemeanors, and the officers it stands for.

    Officers are the year's mean over the months that have a figure.
    """
    minor = (normal_form("category") == "vandalism") | (normal_form("agency_crimetype_id") == "theft - shoplifting (misd)")
    points = (
        clean.where("crime_id is not null and coord1 is not null and coord2 is not null and offense_date_datetime is not null")
        .groupBy("coord1", "coord2", F.year("offense_date_datetime").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(minor).alias("n_minor"))
    )
    counted = in_precincts(points, areas).groupBy("precinct", "year").agg(F.sum("n").alias("incidents"), F.sum("n_minor").alias("minor_incidents"))
    officers = staffing.groupBy("precinct", F.year("month").alias("year")).agg(F.avg("sworn_officers").alias("sworn_officers"))
    share = F.col("minor_incidents") / F.col("incidents")
    return counted.join(officers, ["precinct", "year"], "left").select(
        "precinct", "year", "incidents", "minor_incidents", share.alias("minor_share"), "sworn_officers", (F.col("sworn_officers") * share).alias("minor_officers")
    )


def near_repeats(raw: DataFrame, category: str = "burglary", days: int = 14, degrees: str = "0.002") -> DataFrame:
    """Per map cell of 0.01 degrees, the incidents of a category and how many are followed by another close by.

    A following incident has another id, comes more than an hour and at most `days` days later and lies at most
    `degrees` away in latitude and in longitude. Candidates meet by grid cell and period; the semi join ends at the
    first match, so busy cells, where a match is never far, do not compare all with all.
    """
    exact = {f"_{c}": F.col(c).try_cast("decimal(38,28)") for c in ("coord1", "coord2")}
    rows = raw.where(normal_form("category") == category).select(
        "crime_id", parsing.parse_timestamp("offense_date").alias("at"), parsing.cast_double("coord1").alias("lat"), parsing.cast_double("coord2").alias("lon"),
        *[value.alias(name) for name, value in exact.items()],
    )
    rows = rows.where(F.col("crime_id").isNotNull() & F.col("at").isNotNull() & has_point("lat", "lon"))
    events = rows.groupBy("crime_id", "at", "lat", "lon").agg(F.min("_coord1").alias("y"), F.min("_coord2").alias("x"))
    reach = F.lit(degrees).cast("decimal(6,4)")
    period = F.floor(F.unix_micros(F.col("at").cast("timestamp")) / F.lit(days * 86_400_000_000))
    events = events.withColumns({"row": F.floor(F.col("y") / reach), "column": F.floor(F.col("x") / reach), "period": period})
    around = lambda c: F.explode(F.array(*[F.col(c) + i for i in (-1, 0, 1)]))
    later = events.select(F.col("crime_id").alias("_id"), F.col("at").alias("_at"), F.col("y").alias("_y"), F.col("x").alias("_x"), "row", "column", "period")
    later = later.withColumn("row", around("row")).withColumn("column", around("column"))
    later = later.withColumn("period", F.explode(F.array(F.col("period"), F.col("period") - 1)))
    e, n = events.alias("e"), later.alias("n")
    follows = F.expr(
        f"e.row = n.row and e.column = n.column and e.period = n.period and e.crime_id <> n._id and n._at > e.at + interval 1 hour "
        f"and n._at <= e.at + interval {days} days and abs(n._y - e.y) <= {degrees} and abs(n._x - e.x) <= {degrees}"
    )
    key = ["crime_id", "at", "lat", "lon"]
    followed = e.join(n, follows, "left_semi").select(*key, F.lit(1).alias("_followed"))
    hundredth = lambda c: F.floor(F.col(c) * F.lit(100)).cast("bigint")
    return events.join(followed, key, "left").groupBy(hundredth("y").alias("lat_cell"), hundredth("x").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("burglaries"), F.count("_followed").alias("followed")
    )


def place_reports(changes: DataFrame, category: str = "burglary") -> DataFrame:
    """The cleaned reports of a category with time and point, once per change; snapshot records have a null change_id.

    y and x are the coordinates as exact decimals.
    """
    rows = changes.where(normal_form("category") == category).select(
        "change_id", "crime_id", "updated_at", parsing.parse_timestamp("offense_date").alias("offense_date_datetime"), "masked_address",
        parsing.cast_double("coord1").alias("coord1"), parsing.cast_double("coord2").alias("coord2"),
        F.col("coord1").try_cast("decimal(38,28)").alias("y"), F.col("coord2").try_cast("decimal(38,28)").alias("x"),
    )
    return rows.where(F.col("crime_id").isNotNull() & F.col("offense_date_datetime").isNotNull() & has_point()).distinct()


def near_repeat_alerts(reports: DataFrame, earlier: DataFrame, days: int = 14, degrees: str = "0.002") -> DataFrame:
    """The changes among reports that were sent within `days` of the offense and follow an earlier one close by.

    The earlier one has another id, is a snapshot record or a change with a smaller change_id, and comes more than
    an hour and at most `days` days before. Both sides meet by grid cell and period; the semi join ends at the first match.
    """
    reach = F.lit(degrees).cast("decimal(6,4)")
    period = F.floor(F.unix_micros(F.col("offense_date_datetime").cast("timestamp")) / F.lit(days * 86_400_000_000))
    cells = {"row": F.floor(F.col("y") / reach), "column": F.floor(F.col("x") / reach), "period": period}
    recent = f"change_id is not null and offense_date_datetime between updated_at - interval {days} days and updated_at"
    around = lambda c, steps: F.explode(F.array(*[F.col(c) + i for i in steps]))
    before = earlier.select("change_id", "crime_id", "offense_date_datetime", "y", "x").withColumns(cells)
    for c, steps in {"row": (-1, 0, 1), "column": (-1, 0, 1), "period": (0, 1)}.items():
        before = before.withColumn(c, around(c, steps))
    follows = F.expr(
        "n.row = e.row and n.column = e.column and n.period = e.period and n.crime_id <> e.crime_id and (e.change_id is null or e.change_id < n.change_id) "
        f"and n.offense_date_datetime > e.offense_date_datetime + interval 1 hour and n.offense_date_datetime <= e.offense_date_datetime + interval {days} days "
        f"and abs(n.y - e.y) <= {degrees} and abs(n.x - e.x) <= {degrees}"
    )
    alerts = reports.where(recent).withColumns(cells).alias("n").join(before.alias("e"), follows, "left_semi")
    return alerts.select("change_id", "crime_id", "updated_at", "offense_date_datetime", "masked_address", "coord1", "coord2")
