"""Jobs that locate alerts and report on the gazetteer's coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.functions.geo import geo_point as _geo_point
from alertlens.functions.time import parse_iso_utc
from alertlens.operators.cleaning import split_alerts
from alertlens.operators.geocode import geocode, normalise_gazetteer, with_default_coordinates
from alertlens.operators.nearby import reported_before
from alertlens.plans.wire import alerts
from alertlens.sinks.interim import stored
from alertlens.sources.tables import read_table


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """The landed gazetteer table."""
    return read_table(spark, folder, "gazetteer")


def located_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts split into place and body, with the gazetteer match of the place."""
    return geocode(split_alerts(alerts(spark, folder)), gazetteer(spark, folder))


def gazetteer_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Unique gazetteer keys with row and coordinate counts; ambiguous names flagged."""
    return normalise_gazetteer(gazetteer(spark, folder))


def geocode_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert's place line and key with the gazetteer match, misses kept."""
    return located_alerts(spark, folder).select("id", "location", "place_key", "lat", "lng", "matched")


def coordinate_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert's coordinates, (0, 0) and geocoded false when not located."""
    return with_default_coordinates(located_alerts(spark, folder)).select("id", "lat", "lng", "geocoded")


def geo_point(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert's map point [lng, lat] as 32-bit floats."""
    df = with_default_coordinates(located_alerts(spark, folder))
    return df.select("id", _geo_point(F.col("lat"), F.col("lng")).alias("geo"))


def attach_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert beside its own coordinates and body: one row per alert,
    enrichment computed on the alert's own row, never a pairing of rows."""
    df = with_default_coordinates(located_alerts(spark, folder).filter(F.col("text").isNotNull()))
    return df.select("id", "created_at", "text", "lat", "lng", "Tweet")


def _with_place(spark: SparkSession, folder: str) -> DataFrame:
    return located_alerts(spark, folder).filter(F.col("place_key") != "")


def top_places(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent place keys (ties by key), with their match status."""
    counts = _with_place(spark, folder).groupBy("place_key").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("matched").alias("matched"))
    order = [F.col("n").desc(), F.col("place_key").asc()]
    top = counts.orderBy(*order).limit(k)
    # the window only ranks the k rows kept above
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "place_key", "n", "matched")


def geocode_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, alerts with a place line, matches, ambiguous places and the match rate."""
    df = located_alerts(spark, folder)
    has_place = F.col("place_key") != ""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(has_place).alias("n_with_place"),
        F.count_if(F.col("matched")).alias("n_matched"),
        F.count_if(has_place & F.col("ambiguous")).alias("n_ambiguous"))
    rate = F.when(F.col("n_with_place") > 0, F.col("n_matched") / F.col("n_with_place"))
    return agg.withColumn("match_rate", rate)


def unmatched_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every place key the gazetteer failed to locate, for gazetteer upkeep."""
    return (_with_place(spark, folder).filter(~F.col("matched"))
            .groupBy("place_key")
            .agg(F.count(F.lit(1)).alias("n"), F.bool_or("ambiguous").alias("ambiguous"),
                 F.min("location").alias("example")))


def gazetteer_district_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per gazetteer district (null: none): located alerts, place lines that the
    gazetteer fails to locate, and names with more than one position."""
    rows = gazetteer(spark, folder).withColumn("place_key", tx.place_key(F.col("place")))
    names = (rows.filter(F.col("place_key") != "").groupBy("place_key")
             .agg(F.collect_set("district").alias("districts"), (F.count_distinct("lat", "lng") > 1).alias("unclear"))
             .select("place_key", "unclear", F.explode_outer("districts").alias("district")))
    lines = _with_place(spark, folder).groupBy("place_key").agg(
        F.count_if("matched").alias("located"), F.bool_or("matched").alias("matched"))
    counted = lines.join(names, "place_key", "full_outer").select(
        "district", F.coalesce("located", F.lit(0)).alias("located"),
        F.when(~F.col("matched"), 1).otherwise(0).alias("unmatched"),
        F.coalesce(F.col("unclear").cast("int"), F.lit(0)).alias("unclear"))
    none = [F.lit(0).alias(c) for c in ("located", "unmatched", "unclear")]
    every = rows.select("district", *none).distinct().union(spark.range(1).select(F.lit(None).cast("string"), *none))
    return counted.unionByName(every).groupBy("district").agg(
        F.sum("located").alias("n_located"), F.sum("unmatched").alias("n_unmatched"), F.sum("unclear").alias("n_ambiguous"))


def approx_distinct_places(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per creation day: alerts with a place and an estimate (HyperLogLog++,
    relative standard deviation ``rsd``) of the distinct place keys."""
    df = (split_alerts(alerts(spark, folder))
          .withColumn("created_at_ts", parse_iso_utc(F.col("created_at")))
          .filter(F.col("created_at_ts").isNotNull())
          .withColumn("place_key", tx.place_key(F.col("location")))
          .filter(F.col("place_key") != ""))
    return df.groupBy(F.to_date("created_at_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.approx_count_distinct("place_key", rsd).alias("n_places"))


def fuzzy_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched place lines resolved by canonical form, by a name inside them or by closest spelling."""
    from alertlens.operators.fuzzy import fuzzy_geocode as resolve
    return resolve(located_alerts(spark, folder), gazetteer(spark, folder))


def suggest_places(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Ranked gazetteer places for every distinct line typed into the search box."""
    from alertlens.operators.suggestions import suggest
    lines = read_table(spark, folder, "place_lookups").select(tx.place_key(F.col("line")).alias("place_key"))
    return suggest(lines, gazetteer(spark, folder), most)


def answer_place_lookups(spark: SparkSession, folder: str, metres: float = 500.0, hours: float = 24.0) -> DataFrame:
    """Every search with the place it means (by exact name, else by closest
    spelling), the alerts near it in the hours before, and the latest of them."""
    from alertlens.operators.fuzzy import fuzzy_geocode as resolve
    searches = read_table(spark, folder, "place_lookups").withColumn("place_key", tx.place_key(F.col("line")))
    lines = searches.filter("place_key <> ''").select(F.col("place_key").alias("id"), F.col("place_key").alias("location")).distinct()
    lines = geocode(lines, gazetteer(spark, folder))
    near = resolve(lines, gazetteer(spark, folder)).select("place_key", F.col("lat").alias("f_lat"), F.col("lng").alias("f_lng"))
    places = stored(lines.join(near, "place_key", "left").select(
        "place_key", F.coalesce("lat", "f_lat").alias("lat"), F.coalesce("lng", "f_lng").alias("lng")), "searched-places")
    located = located_alerts(spark, folder).filter("matched").select(
        parse_iso_utc(F.col("created_at")).alias("created_at"), "lat", "lng")
    questions = searches.join(places, "place_key", "left").select("lookup_id", F.col("looked_up_at").alias("asked_at"), "lat", "lng")
    return reported_before(questions, stored(located, "located-alerts"), metres, hours)
