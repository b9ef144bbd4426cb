"""Locating place lines through a gazetteer.

The gazetteer is reduced to unique keys first, so the join can never
multiply alerts. A name with several distinct coordinate pairs is
ambiguous and locates nothing. The key side is small and size-checked, so
the join is a broadcast hash join that keeps the alerts where they are; a
hot place costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.operators.cleaning import split_alerts


def normalise_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One row per place key among rows with coordinates.

    Columns: place_key, lat, lng (null when ambiguous), n_rows, n_coords, ambiguous.
    """
    rows = (gazetteer.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .withColumn("place_key", tx.place_key(F.col("place"))))
    agg = rows.groupBy("place_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("lat", "lng").alias("n_coords"),
        F.min("lat").alias("_lat"),
        F.min("lng").alias("_lng"),
    )
    single = F.col("n_coords") == 1
    return agg.select(
        "place_key",
        F.when(single, F.col("_lat")).alias("lat"),
        F.when(single, F.col("_lng")).alias("lng"),
        "n_rows", "n_coords",
        (F.col("n_coords") > 1).alias("ambiguous"),
    )


def geocode(alerts: DataFrame, gazetteer: DataFrame, location_col: str = "location") -> DataFrame:
    """Left-join each alert's place key to the unique gazetteer keys; ``gazetteer``
    may also be the rows that ``normalise_gazetteer`` made of it.

    Adds place_key, lat, lng (null on a miss), matched and ambiguous
    (the key is a gazetteer name with several coordinate pairs).
    """
    normalised = {"place_key", "n_coords"} <= set(gazetteer.columns)
    keys = ((gazetteer if normalised else normalise_gazetteer(gazetteer))
            .filter(F.col("place_key") != "")
            .select("place_key",
                    F.col("lat").alias("_g_lat"), F.col("lng").alias("_g_lng"),
                    F.col("ambiguous").alias("_g_ambiguous")))
    df = alerts.withColumn("place_key", tx.place_key(F.col(location_col)))
    joined = df.join(keys, on="place_key", how="left")
    return (joined
            .withColumn("lat", F.col("_g_lat"))
            .withColumn("lng", F.col("_g_lng"))
            .withColumn("matched", F.col("_g_lat").isNotNull())
            .withColumn("ambiguous", F.coalesce(F.col("_g_ambiguous"), F.lit(False)))
            .drop("_g_lat", "_g_lng", "_g_ambiguous"))


def with_default_coordinates(located: DataFrame) -> DataFrame:
    """Use (0.0, 0.0) for unlocated alerts and add ``geocoded``; a real match
    at (0, 0) still counts as geocoded."""
    return located.withColumns({
        "geocoded": F.col("matched"),
        "lat": F.coalesce(F.col("lat"), F.lit(0.0)),
        "lng": F.coalesce(F.col("lng"), F.lit(0.0)),
    })


def locate(decoded_alerts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Split decoded alerts into place and body, geocode the place and default
    the coordinates of unlocated alerts."""
    return with_default_coordinates(geocode(split_alerts(decoded_alerts), gazetteer))
