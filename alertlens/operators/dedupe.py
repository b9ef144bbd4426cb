"""One alert per id: every poll resends recent alerts, so an id arrives
several times. The record kept is the earliest on the bus (ties: lowest
partition, then offset), chosen with a min over a struct so that each map
task pre-aggregates its copies before the shuffle; a hot id costs one row
per map task, not one row per copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.decode import usable_alert_records
from alertlens.sources.bus import ALERT_TOPIC

KEPT = ["created_at", "text", "author", "lang"]


def earliest_per_id(decoded: DataFrame, keep: list[str] = KEPT) -> DataFrame:
    """Reduce usable decoded records to one row per id with ``first_seen``,
    ``copies`` (records counted, repeats included) and the kept fields."""
    best = F.min(F.struct("timestamp", "partition", "offset", *keep)).alias("best")
    agg = decoded.groupBy("id").agg(best, F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "id",
        *[F.col("best")[c].alias(c) for c in keep],
        F.col("best.timestamp").alias("first_seen"),
        F.col("best.partition").alias("first_partition"),
        F.col("best.offset").alias("first_offset"),
        "copies",
    )


def dedupe_alerts(records: DataFrame, topic: str = ALERT_TOPIC,
                  numeric_id: bool = False, keep: list[str] = KEPT) -> DataFrame:
    """One decoded alert per id from raw bus records.

    Columns: id, the ``keep`` fields (created_at, text, author, lang by
    default; fewer fields make the shuffle narrower), first_seen,
    first_partition, first_offset, copies.
    """
    return earliest_per_id(usable_alert_records(records, topic, numeric_id), keep)
