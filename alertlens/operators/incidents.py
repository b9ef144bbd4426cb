"""Incidents: reports of one class that lie close in place and time.

Two reports are linked when they are at most a given distance and time apart,
and an incident is everything that links connect. No pairs of reports are
formed to find them:

- The globe is cut into cubes so small that any two points in one are within
  the distance, and time into buckets as wide as the time limit. Reports that
  share class, cube and bucket are linked by definition and become one block.
- Blocks of one cube in neighbouring buckets are compared as blocks.
- Only between cubes do places matter, and there each place counts once for a
  bucket, however many reports name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.geo import distance_m, globe_position
from alertlens.operators.components import components
from alertlens.sinks.interim import stored

AXES = ("x", "y", "z")


def merge_reports(reports: DataFrame, metres: float = 500.0, minutes: int = 60) -> DataFrame:
    """One row per incident among ``reports`` (id, created_at, lat, lng and
    prediction): incident_id (its smallest id), prediction, first_at, last_at
    and n_reports.

    A report without a time, a place or a class is an incident of its own.
    Repeated rows of an id count as reports each."""
    limit, within = minutes * 60_000_000, metres * 0.9999 / 3 ** 0.5
    complete = F.col("created_at").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("prediction").isNotNull()
    placed = reports.where(complete).withColumns({"at": F.unix_micros("created_at"), **globe_position(F.col("lat"), F.col("lng"))}) \
        .withColumns({"bucket": F.floor(F.col("at") / limit), "cube": F.array(*(F.floor(F.col(a) / within) for a in AXES))})
    places = stored(placed.groupBy("prediction", "cube", "bucket", "lat", "lng", *AXES).agg(
        F.min("id").alias("id"), F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n")), "places")
    block = ["prediction", "cube", "bucket"]
    blocks = stored(places.groupBy(*block).agg(
        F.min("id").alias("block"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")), "blocks")

    later = blocks.select("prediction", "cube", (F.col("bucket") - 1).alias("bucket"), F.col("block").alias("b"), F.col("first").alias("next"))
    in_cube = blocks.join(later, block).where(F.col("next") - F.col("last") <= limit).select(F.col("block").alias("a"), "b")

    # A place looks into the wide cubes that its circle touches, at most eight, in its own bucket and the next.
    known = places.join(blocks.select(*block, "block"), block)
    wide = 2 * metres
    own = known.withColumn("near", F.array(*(F.floor(F.col(a) / wide) for a in AXES)))
    reach = known.select("prediction", "cube", "block", "last", "lat", "lng", F.explode(F.array("bucket", F.col("bucket") + 1)).alias("bucket"), *AXES)
    for a in AXES:
        reach = reach.withColumn(f"near_{a}", F.explode(F.sequence(
            F.floor((F.col(a) - metres) / wide), F.floor((F.col(a) + metres) / wide))))
    reach = reach.withColumn("near", F.array(*(F.col(f"near_{a}") for a in AXES)))
    left, right = own.alias("l"), reach.alias("r")
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("prediction", "near", "bucket")]
    close = (F.col("l.cube") != F.col("r.cube")) & (F.col("l.first") - F.col("r.last") <= limit) \
        & (distance_m(*(F.col(c) for c in ("l.lat", "l.lng", "r.lat", "r.lng"))) <= metres)
    across = left.join(right, same).where(close).select(F.col("l.block").alias("a"), F.col("r.block").alias("b"))

    merged = components(in_cube.union(across))
    alone = reports.where(~complete).select(F.col("id").alias("incident_id"), "prediction", F.col("created_at").alias("first_at"),
                                            F.col("created_at").alias("last_at"), F.lit(1).cast("long").alias("n_reports"))
    return blocks.join(merged, F.col("block") == F.col("node"), "left").groupBy(
        F.coalesce("component", "block").alias("incident_id"), "prediction").agg(
        F.timestamp_micros(F.min("first")).alias("first_at"), F.timestamp_micros(F.max("last")).alias("last_at"), F.sum("n").alias("n_reports")).union(alone)
