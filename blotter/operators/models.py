"""Models over incident data: hotspot clustering, monthly forecasts, category imputation.

Clustering uses Spark ML's distributed k-means. The forecast and the imputer
are plain aggregates and joins: a seasonal-naive forecast scaled by the
year-on-year trend, and the most frequent category of each offense type.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.reports import COUNT
from blotter.operators.scalars import with_scalars


#: Points that one task of the clustering holds at most, about 160 MB.
POINTS_PER_TASK = 1_000_000


def mappable_points(clean: DataFrame) -> DataFrame:
    """Rows with both coordinates known and not the (0, 0) placeholder."""
    lat, lon = F.col("coord1"), F.col("coord2")
    return clean.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))


def spread_points(points: DataFrame, per_task: int = POINTS_PER_TASK) -> DataFrame:
    """The coordinates of points (crime_id, coord1, coord2), dealt over enough tasks if there are more than one should hold.

    Every round of the clustering reads all points again, and a well compressed file has many of them. Dealt points are
    checkpointed, so that they are dealt once.
    """
    tasks = -(-points.count() // per_task)
    if tasks > 1:
        # Twice as many, since hashing deals unevenly. Sorted, so that a seed gives the same clusters again.
        dealt = points.repartition(2 * tasks, "crime_id", "coord1", "coord2").select("coord1", "coord2")
        return dealt.sortWithinPartitions("coord1", "coord2").checkpoint()
    return points.select("coord1", "coord2")


def hotspot_clusters(clean: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """k hotspot centres of incident coordinates and the incidents nearest to each.

    Columns: cluster_id, centre_lat, centre_lon, incidents, mean_distance
    (mean Euclidean distance in degrees of the cluster's points to its centre).
    """
    points = VectorAssembler(inputCols=["coord1", "coord2"], outputCol="features").transform(
        spread_points(mappable_points(clean).select("crime_id", "coord1", "coord2"))
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(points)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    centre_df = clean.sparkSession.createDataFrame(centres, "cluster_id int, centre_lat double, centre_lon double")
    assigned = model.transform(points).join(F.broadcast(centre_df), "cluster_id")
    distance = F.sqrt((F.col("coord1") - F.col("centre_lat")) ** 2 + (F.col("coord2") - F.col("centre_lon")) ** 2)
    return assigned.groupBy("cluster_id", "centre_lat", "centre_lon").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg(distance).alias("mean_distance")
    )


def forecast_monthly_counts(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the next `horizon` monthly totals of every category label.

    Each label's forecast for month m is its total in the same month of the last
    year (0 if it had none), scaled once for each year ahead by the ratio of its last twelve
    months to the twelve before (1 when that earlier year is empty). Labels are compared exactly; a null label is one.
    """
    totals = monthly.where(F.col("offense_month").isNotNull()).groupBy("crime_type_category", "offense_month").agg(
        F.sum(COUNT).alias("total")
    )
    label_w = Window.partitionBy("crime_type_category")
    with_last = with_scalars(totals, totals.agg(F.max("offense_month").alias("last_month")))
    age = F.months_between("last_month", "offense_month").cast("int")
    recent = F.sum(F.when(age < 12, F.col("total")).otherwise(0)).over(label_w)
    before = F.sum(F.when((age >= 12) & (age < 24), F.col("total")).otherwise(0)).over(label_w)
    labels = with_last.select(
        "crime_type_category", "last_month", F.when(before > 0, recent / before).otherwise(1.0).alias("trend")
    ).distinct()
    ahead = labels.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    same_month = F.add_months("last_month", (F.col("_ahead") - 1) % 12 - 11)
    years = F.ceil(F.col("_ahead") / 12)
    past = totals.select(F.col("crime_type_category").alias("_label"), F.col("offense_month").alias("_month"), "total")
    known = ahead.join(past, F.col("crime_type_category").eqNullSafe(F.col("_label")) & (same_month == F.col("_month")), "left")
    last_year = F.coalesce("total", F.lit(0))
    return known.select(
        "crime_type_category",
        F.add_months("last_month", F.col("_ahead")).alias("forecast_month"),
        (last_year * F.pow("trend", years)).alias("forecast"),
        last_year.alias("same_month_last_year"),
        "trend",
    )


def impute_missing_category(clean: DataFrame) -> DataFrame:
    """Predicted category for rows whose category is null: the type's most frequent one.

    Ties go to the least category; a type never seen with a category falls
    back to the most frequent category overall. confidence is the predicted
    category's share of the type's labelled rows.
    """
    labelled = clean.where(F.col("category").isNotNull())
    pairs = labelled.groupBy("agency_crimetype_id", "category").agg(F.count(F.lit(1)).alias("n"))
    by_type = Window.partitionBy("agency_crimetype_id")
    ranked = pairs.withColumns(
        {
            "_pos": F.row_number().over(by_type.orderBy(F.desc("n"), F.asc("category"))),
            "_all": F.sum("n").over(by_type),
        }
    ).where(F.col("_pos") == 1)
    per_type = ranked.where(F.col("agency_crimetype_id").isNotNull()).select(
        "agency_crimetype_id",
        F.col("category").alias("_typed"),
        (F.col("n") / F.col("_all")).alias("_typed_conf"),
    )
    overall = pairs.groupBy("category").agg(F.sum("n").alias("n"))
    top = overall.withColumn("_all", F.sum("n").over(Window.partitionBy())).orderBy(F.desc("n"), "category").limit(1)
    fallback = top.select(F.col("category").alias("_fallback"), (F.col("n") / F.col("_all")).alias("_fallback_conf"))
    missing = clean.where(F.col("category").isNull())
    joined = with_scalars(missing.join(per_type, "agency_crimetype_id", "left"), fallback)
    return joined.select(
        "crime_id",
        "agency_crimetype_id",
        "masked_address",
        "offense_date_datetime",
        F.coalesce("_typed", "_fallback").alias("predicted_category"),
        F.when(F.col("_typed").isNotNull(), F.col("_typed_conf")).otherwise(F.col("_fallback_conf")).alias("confidence"),
    )
