"""Search documents: shaping, compaction of replays, and merging by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.geo import geo_point
from alertlens.functions.labels import class_name
from alertlens.functions.time import parse_iso_utc
from alertlens.schemas import INDEX_DOCUMENT_COLUMNS, INDEXED_DOCUMENT_COLUMNS


def to_documents(scored: DataFrame, keep: list[str] = []) -> DataFrame:
    """The seven-field document with the index's types: id bigint (rows whose
    id is not all digits or beyond a bigint are left out), created_at parsed
    (null when unreadable), doubles kept, geo [lng, lat] as floats and the
    class name as prediction. Columns named in ``keep`` follow as they are."""
    id_ok = F.col("id").rlike("^[0-9]+\\z") & F.col("id").try_cast("bigint").isNotNull()
    return scored.filter(id_ok).select(
        F.col("id").try_cast("bigint").alias("id"),
        parse_iso_utc(F.col("created_at")).alias("created_at"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        F.col("Tweet"),
        geo_point(F.col("lat"), F.col("lng")).alias("geo"),
        class_name(F.col("prediction")).alias("prediction"), *keep)


def compact(indexed: DataFrame, columns: list[str] = INDEXED_DOCUMENT_COLUMNS) -> DataFrame:
    """One document per id: the one with the latest ``indexed_at``. A max over
    a struct keeps it a partial (map-side) aggregation, so an id replayed
    many times moves one row per map task. Only ``columns`` are read."""
    rest = [c for c in columns if c not in ("id", "indexed_at")]
    latest = F.max(F.struct("indexed_at", *rest)).alias("_doc")
    return (indexed.groupBy("id").agg(latest)
            .select("id", *[F.col("_doc")[c].alias(c) for c in rest], F.col("_doc.indexed_at").alias("indexed_at")))


def merge_by_id(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: one row per id of either side; a fresh document wins (with a null
    ``indexed_at``), otherwise the current document stays as it is."""
    cur = compact(current)
    new = fresh.select(*INDEX_DOCUMENT_COLUMNS).withColumn("_fresh", F.lit(True))
    joined = cur.alias("c").join(new.alias("n"), F.col("c.id") == F.col("n.id"), "full_outer")
    has_new = F.col("n._fresh").isNotNull()
    cols = [F.coalesce(F.col("n.id"), F.col("c.id")).alias("id")]
    for c in INDEX_DOCUMENT_COLUMNS[1:]:
        cols.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
    cols.append(F.when(has_new, F.lit(None).cast("timestamp")).otherwise(F.col("c.indexed_at")).alias("indexed_at"))
    return joined.select(*cols)
