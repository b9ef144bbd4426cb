"""Counting what happened near a place shortly before a moment.

Only distinct places are compared with each other, however many alerts name
them. Each alert is then sent to the asked places near it, and each question to
the time bucket it falls in and the one before, both as wide as the time limit:
no question meets its alerts one by one, only running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.geo import distance_m, globe_position

AXES = ("x", "y", "z")


def near_places(asked: DataFrame, named: DataFrame, metres: float) -> DataFrame:
    """Pairs of distinct positions at most ``metres`` apart: lat, lng of
    ``asked`` with near_lat, near_lng of ``named``."""
    def in_cubes(places: DataFrame, reach: float) -> DataFrame:
        places = places.select("lat", "lng").dropna().distinct().withColumns(globe_position(F.col("lat"), F.col("lng")))
        for a in AXES:
            places = places.withColumn(a, F.explode(F.sequence(
                F.floor((F.col(a) - reach) / (2 * metres)), F.floor((F.col(a) + reach) / (2 * metres)))))
        return places
    # a little beyond the limit, so that rounding loses no pair
    near = in_cubes(named, 0.0).withColumnsRenamed({"lat": "near_lat", "lng": "near_lng"})
    return in_cubes(asked, metres * 1.0001).join(near, list(AXES)).filter(
        distance_m(*(F.col(c) for c in ("lat", "lng", "near_lat", "near_lng"))) <= metres).drop(*AXES)


def reported_before(questions: DataFrame, alerts: DataFrame, metres: float = 500.0, hours: float = 24.0) -> DataFrame:
    """For each of ``questions`` (lookup_id, asked_at, lat, lng): n_alerts of
    ``alerts`` (created_at, lat, lng) within the distance and created in the
    hours up to ``asked_at``, both ends included, and the latest as last_at.

    Both are null for a question without a place. One without a time has no alerts."""
    width = int(hours * 3_600_000_000)
    placed = questions.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    pairs = near_places(placed, alerts, metres)
    happened = (alerts.filter(F.col("created_at").isNotNull()).groupBy(
        F.col("lat").alias("near_lat"), F.col("lng").alias("near_lng"), F.unix_micros("created_at").alias("at")).agg(F.count("*").alias("n"))
        .join(pairs, ["near_lat", "near_lng"]).groupBy("lat", "lng", "at").agg(F.sum("n").alias("n"))
        .withColumn("bucket", F.floor(F.col("at") / width)))
    asked = placed.select("lat", "lng", F.unix_micros("asked_at").alias("asked")).dropna().distinct()
    # up to the question in its own bucket, from the start of its hours in the one before
    own = asked.select("lat", "lng", "asked", F.col("asked").alias("at"), F.floor(F.col("asked") / width).alias("bucket"))
    before = asked.select("lat", "lng", "asked", (F.col("asked") - width).alias("at"), (F.floor(F.col("asked") / width) - 1).alias("bucket"))
    rows = happened.unionByName(own.withColumn("late", F.lit(False)).unionByName(before.withColumn("late", F.lit(True))), allowMissingColumns=True)
    moment = Window.partitionBy("lat", "lng", "bucket").orderBy("at")
    earlier = moment.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = moment.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    event_at = F.when(F.col("n").isNotNull(), F.col("at"))
    counted = rows.select("lat", "lng", "asked", "late", *[
        F.struct(F.sum("n").over(w).alias("n"), F.max(event_at).over(w).alias("last")).alias(name)
        for name, w in (("up_to", earlier), ("since", later))]).filter(F.col("asked").isNotNull())
    part = F.when(F.col("late"), F.col("since")).otherwise(F.col("up_to"))
    answers = counted.groupBy("lat", "lng", "asked").agg(
        F.sum(part["n"]).alias("n"), F.timestamp_micros(F.max(part["last"])).alias("last_at"))
    found = questions.withColumn("asked", F.unix_micros("asked_at")).join(answers, ["lat", "lng", "asked"], "left")
    return found.select("lookup_id", "lat", "lng", F.when(
        F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.coalesce("n", F.lit(0))).alias("n_alerts"), "last_at")
