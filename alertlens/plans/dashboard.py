"""The tables behind the dashboard, computed from the index's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.functions.geo import cell, is_located
from alertlens.functions.time import bucket_start
from alertlens.operators.incidents import merge_reports
from alertlens.operators.index import compact
from alertlens.sources.tables import read_table


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The current document of each id, with the named columns only."""
    return compact(read_table(spark, folder, "index_snapshot"), list(columns))


def _cells(docs: DataFrame, per_degree: int) -> DataFrame:
    return (docs.filter(is_located(F.col("lat"), F.col("lng")))
            .withColumns({"cell_lat": cell(F.col("lat"), per_degree),
                          "cell_lng": cell(F.col("lng"), per_degree)}))


def geo_heatmap(spark: SparkSession, folder: str, per_degree: int = 16) -> DataFrame:
    """Located documents per map cell and class."""
    return (_cells(_documents(spark, folder, "lat", "lng", "prediction"), per_degree)
            .groupBy("cell_lat", "cell_lng", "prediction").agg(F.count(F.lit(1)).alias("n")))


def incident_counts(spark: SparkSession, folder: str, width_seconds: int = 3600) -> DataFrame:
    """Documents per fixed-width time bucket (aligned to the epoch) and class."""
    return (_documents(spark, folder, "created_at", "prediction")
            .groupBy(bucket_start(F.col("created_at"), width_seconds).alias("bucket_start"), "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def cell_class_share(spark: SparkSession, folder: str, per_degree: int = 16) -> DataFrame:
    """Each class's share of a cell's located documents. The window runs over
    the aggregated heatmap, at most one row per class in a cell."""
    heat = geo_heatmap(spark, folder, per_degree)
    total = F.sum("n").over(Window.partitionBy("cell_lat", "cell_lng"))
    return heat.withColumn("total", total).withColumn("share", F.col("n") / F.col("total"))


def hourly_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by UTC hour of day and class, with the share of the class."""
    counts = (_documents(spark, folder, "created_at", "prediction")
              .groupBy(F.hour("created_at").alias("hour"), "prediction")
              .agg(F.count(F.lit(1)).alias("n")))
    # at most 24 rows per class reach this window
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("prediction")))


def incident_bursts(spark: SparkSession, folder: str, gap_minutes: int = 30,
                    min_size: int = 3, per_degree: int = 16) -> DataFrame:
    """Runs of documents in one cell where each follows the previous by at
    most ``gap_minutes``.

    Documents in one time bucket as wide as the gap belong to one burst, so
    they are counted per cell, bucket and class first. Only those counts are
    ordered within a cell, at most a few per gap however busy it is."""
    docs = _cells(_documents(spark, folder, "created_at", "lat", "lng", "prediction"), per_degree)
    cell_of = ["cell_lat", "cell_lng"]
    counts = docs.filter(F.col("created_at").isNotNull()) \
        .groupBy(*cell_of, bucket_start(F.col("created_at"), 60 * gap_minutes).alias("bucket"), "prediction") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    buckets = counts.groupBy(*cell_of, "bucket").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(F.struct("prediction", "n")).alias("classes"))
    in_order = Window.partitionBy(*cell_of).orderBy("bucket")
    apart = F.col("first") > F.lag("last").over(in_order) + F.expr(f"interval {gap_minutes} minutes")
    bursts = buckets.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))) \
        .withColumn("burst", F.sum("apart").over(in_order)) \
        .select(*cell_of, "burst", "first", "last", F.inline("classes")) \
        .groupBy(*cell_of, "burst", "prediction") \
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    most = F.min(F.when(F.col("prediction").isNotNull(), F.struct((-F.col("n")).alias("n"), "prediction")))
    return bursts.groupBy(*cell_of, "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("n"),
        F.count("prediction").alias("n_classes"), most["prediction"].alias("top_class")) \
        .filter(F.col("n") >= min_size).drop("burst")


def merge_incident_reports(spark: SparkSession, folder: str, metres: float = 500.0, minutes: int = 60) -> DataFrame:
    """Incidents instead of alerts: located documents of one class that links of
    at most ``metres`` and ``minutes`` connect, as one row each."""
    docs = _documents(spark, folder, "created_at", "lat", "lng", "prediction")
    return merge_reports(docs.filter(F.coalesce(is_located(F.col("lat"), F.col("lng")), F.lit(True))), metres, minutes)
