"""Jobs over the landed bus records of the alert topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.functions.payload import encode_json, is_utf8, utf8_bytes, utf8_text
from alertlens.functions.time import parse_iso_utc, seconds_between
from alertlens.operators.decode import DIGITS, alert_records, decode_records, quarantine, usable_alert_records
from alertlens.operators.dedupe import dedupe_alerts as _dedupe
from alertlens.session import shared_folder
from alertlens.sinks.bus import write_folder, write_kafka
from alertlens.sources.bus import ALERT_TOPIC, read_landed
from alertlens.sources.pages import read_pages
from alertlens.sources.tables import read_table, table_path

CLEAN_TOPIC = "incident_alerts_clean"


def wire(spark: SparkSession, folder: str) -> DataFrame:
    """The landed bus records."""
    return read_landed(spark, table_path(folder, "alert_wire"))


def alerts(spark: SparkSession, folder: str, numeric_id: bool = False,
           keep: list[str] | None = None) -> DataFrame:
    """One decoded alert per id (see ``operators.dedupe``)."""
    if keep is None:
        return _dedupe(wire(spark, folder), numeric_id=numeric_id)
    return _dedupe(wire(spark, folder), numeric_id=numeric_id, keep=keep)


def timed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts whose created_at parses, with ``created_at_ts``."""
    return (alerts(spark, folder)
            .withColumn("created_at_ts", parse_iso_utc(F.col("created_at")))
            .filter(F.col("created_at_ts").isNotNull()))


def numbered_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with an all-digit id and ``id_number``, which orders ids of any length by value."""
    return (alerts(spark, folder)
            .filter(F.col("id").rlike("^[0-9]+\\z"))
            .withColumn("_digits", F.regexp_replace("id", "^0+", ""))
            .withColumn("id_number", F.struct(F.length("_digits").alias("length"), F.col("_digits").alias("digits")))
            .drop("_digits"))


# --- record level ---------------------------------------------------------

def payload_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's key and value bytes as UTF-8 text."""
    return wire(spark, folder).select(
        "topic", "partition", "offset",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
        is_utf8(F.col("value")).alias("valid_utf8"))


def alert_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Alert fields lifted out of each alert-topic record (null when undecodable)."""
    return alert_records(wire(spark, folder)).select("partition", "offset", "id", "created_at", "text")


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed alert fields of each alert-topic record, with a corrupt flag."""
    return alert_records(wire(spark, folder)).select(
        "partition", "offset", "corrupt", "id", "created_at", "text", "author", "lang")


def quarantine_bad_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Set aside alert-topic records that cannot become an alert, with the
    reason, in their own folder (a fresh one under the shared root unless
    given); the decoding jobs skip these records instead of failing."""
    path = out_path or shared_folder(spark, "quarantine", "alert_wire", fresh=True)
    quarantine(wire(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records set aside per partition, day of arrival and reason, beside all
    records of that partition and day; a record landed twice counts once."""
    counts = alert_records(wire(spark, folder)).groupBy(
        "partition", F.to_date("timestamp").alias("day"), "reason").agg(F.count_distinct("offset").alias("n"))
    everything = Window.partitionBy("partition", "day")  # at most one row per reason
    return counts.withColumn("n_records", F.sum("n").over(everything)).filter(F.col("reason").isNotNull())


def batch_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, usable alert records and distinct alert ids."""
    decoded = decode_records(wire(spark, folder))
    valid = decoded["usable"] & (F.col("topic") == ALERT_TOPIC)
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(valid).alias("n_valid"),
        F.count_distinct(F.when(valid, F.col("id"))).alias("n_ids"))


def wire_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: offset range, gaps, records landed twice, latest time."""
    agg = wire(spark, folder).groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_offsets"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("timestamp").alias("last_timestamp"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "n_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        (F.col("_rows") - F.col("n_offsets")).alias("n_repeated"),
        "last_timestamp")


# --- alert level ------------------------------------------------------------

def dedupe_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded alert per id, from its earliest record."""
    return alerts(spark, folder).select(
        "id", "created_at", "text", "author", "lang", "first_seen", "copies")


def delivery_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Number of alerts per copy count."""
    return (alerts(spark, folder).groupBy("copies")
            .agg(F.count(F.lit(1)).alias("n_alerts"))
            .withColumn("n_records", F.col("copies") * F.col("n_alerts")))


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert as a JSON object with sorted keys, the collector's format."""
    return alerts(spark, folder).select(
        "id", encode_json("author", "created_at", "id", "lang", "text").alias("json"))


def publish_records(spark: SparkSession, records: DataFrame, name: str,
                    servers: str | None = None, out_path: str | None = None) -> DataFrame:
    """Publish (key, value, topic) records to Kafka when ``servers`` is given,
    else land them in a folder stand-in; returns what was published."""
    if servers:
        write_kafka(records.select("key", "value", "topic"), servers)
        return records
    path = out_path or shared_folder(spark, "bus", name, fresh=True)
    write_folder(records, path, mode="errorifexists")
    return spark.read.parquet(path)


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alerts as bus records keyed by id for the cleaned topic."""
    return alerts(spark, folder).select(
        utf8_bytes(F.col("id")).alias("key"),
        utf8_bytes(encode_json("created_at", "id", "text")).alias("value"),
        F.lit(CLEAN_TOPIC).alias("topic"))


def wire_publish(spark: SparkSession, folder: str, servers: str | None = None,
                 out_path: str | None = None) -> DataFrame:
    """Publish the distinct alerts to the cleaned topic (or its folder stand-in)."""
    return publish_records(spark, clean_records(spark, folder), CLEAN_TOPIC, servers, out_path)


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines of each alert's text."""
    return alerts(spark, folder).select("id", tx.line_count(F.col("text")).alias("n_lines"))


def split_place_body(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert's raw place line and body line."""
    t = F.col("text")
    return (alerts(spark, folder).filter(t.isNotNull())
            .select("id", tx.place_line(t).alias("location"), tx.body_line(t).alias("Tweet")))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert's creation time parsed as UTC (null when unreadable)."""
    return alerts(spark, folder).select(
        "id", "created_at", parse_iso_utc(F.col("created_at")).alias("created_at_ts"))


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alerts per author and UTC day of creation."""
    return (timed_alerts(spark, folder)
            .groupBy("author", F.to_date("created_at_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    return timed_alerts(spark, folder).select(
        F.to_date("created_at_ts").alias("day"),
        seconds_between(F.col("first_seen"), F.col("created_at_ts")).alias("lag"))


def arrival_lag_stats(spark: SparkSession, folder: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per creation day: alerts, late arrivals and mean / max / min lag in seconds."""
    return _lags(spark, folder).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag") > late_seconds).alias("n_late"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.min("lag").alias("min_lag"))


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per creation day: exact count and approximate 50/90/99th percentile lags
    (each an actual lag whose rank is within n/accuracy of the target)."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (_lags(spark, folder).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n alerts with the smallest numeric id, texts untruncated."""
    return (numbered_alerts(spark, folder)
            .orderBy("id_number", "id").limit(n)
            .select("id", "created_at", "text"))


def latest_alerts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n newest alerts (ties: larger numeric id first); rank 1 is the newest."""
    order = [F.col("created_at_ts").desc(), F.col("id_number").desc(), F.col("id").desc()]
    top = (numbered_alerts(spark, folder)
           .withColumn("created_at_ts", parse_iso_utc(F.col("created_at")))
           .filter(F.col("created_at_ts").isNotNull())
           .orderBy(*order).limit(n))
    # the window only ranks the n rows kept by the top-n above
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "id", "created_at_ts", "text")


def latest_alerts_per_account(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each author's n newest alerts; the per-author limit is applied inside
    each map task before the shuffle, so a busy account moves n rows per task."""
    order = [F.col("created_at_ts").desc(), F.col("id_number").desc(), F.col("id").desc()]
    w = Window.partitionBy("author").orderBy(*order)
    return (numbered_alerts(spark, folder)
            .filter(F.col("author").isNotNull())
            .withColumn("created_at_ts", parse_iso_utc(F.col("created_at")))
            .filter(F.col("created_at_ts").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("author", "rank", "id", "created_at_ts"))


def alert_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """When each alert was first collected from a search page, first reached the
    topic and was first indexed; null for a stage it never reached."""
    stages = {
        "collected_at": read_pages(spark, table_path(folder, "search_pages"))
        .select(F.explode("data.id").alias("id"), F.col("fetched_at").alias("at")),
        "on_topic_at": usable_alert_records(wire(spark, folder)).select("id", F.col("timestamp").alias("at")),
        "indexed_at": read_table(spark, folder, "index_snapshot")
        .select(F.col("id").cast("string").alias("id"), F.col("indexed_at").alias("at")),
    }
    seen = reduce(DataFrame.unionByName, [rows.withColumn("stage", F.lit(name)) for name, rows in stages.items()])
    number = F.when(F.col("id").rlike(DIGITS), F.col("id").try_cast("bigint"))
    return (seen.withColumn("id", number).filter(F.col("id").isNotNull()).groupBy("id")
            .agg(*[F.min(F.when(F.col("stage") == name, F.col("at"))).alias(name) for name in stages]))
