"""Mixing of sources to target weights, by Pareto order sampling.

Each source gets a target: its weight's share of all words, but at most
``most_copies`` times what it holds; what a full source can't take goes to the
others by weight. Within a source, a document's expected number of copies is
the target over the source's size, times its relative ``preference`` if that
column is named. Its whole part is taken for certain. For the rest, a document
draws a fixed random number; its odds over the odds of inclusion give its rank
(Pareto sampling), and documents are taken by rank until one exceeds the room
that is left in the target. Shorter documents then get their turn by rank. If
only long documents are left, others give one more copy, and the last place
goes to the document that fits the remaining room best.

The words taken are found without sorting a source in one task: ranks are
summed by interval first, and only the interval where the target is reached
is ordered. All steps are DataFrame operations on ids, sources and sizes.

A null text has no words and gives no more than its certain copies; a null source is one source, last in order. Rows
that share a doc_id share their random number, so reruns take the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
INTERVALS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources sorted by capacity over weight fill up in that order; the level at
    which the others share what is left is the highest that any prefix gives."""
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    return sizes.withColumns({"weight": weight, "capacity": F.col("source_size") * most_copies}) \
        .withColumn("level", left / F.sum("weight").over(onwards)) \
        .withColumn("level", F.max("level").over(everything)) \
        .withColumn("target", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("level"))) \
        .select("source", "source_size", "preferred", "target")


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on keys that may be null."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [left[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return left.join(renamed, on, "left").drop(*(f"_{k}" for k in keys))


def mixture(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
            preference: str | None = None, seed: int = 1) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words, its source's
    ``source_size`` and ``target``, and the ``copies`` the mix takes."""
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    docs = stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.greatest(liking, F.lit(0.0)).alias("liking")), "sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * F.col("liking")).alias("preferred"))
    targets = stored(source_targets(sizes, weights, most_copies), "targets")

    expected = F.when(F.col("preferred") > 0, F.least(
        F.lit(float(most_copies)), F.col("target") * F.col("liking") / F.col("preferred"))).otherwise(0.0)
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0**53
    odds = drawn / (1 - drawn) * (1 - F.col("part")) / F.col("part")
    ranked = _joined(docs, targets, "source") \
        .withColumn("expected", expected).withColumn("whole", F.floor("expected")) \
        .withColumn("part", F.col("expected") - F.col("whole")) \
        .withColumn("rank", F.when(F.col("part") > 0, odds / (1 + odds)).otherwise(drawn)) \
        .withColumn("interval", F.floor(F.col("rank") * INTERVALS).cast("int"))

    rooms = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("room"))
    taken = ranked.withColumn("copies", F.col("whole"))
    for offer in ("part > 0 and copies = whole",) * 2 + (f"copies < {most_copies}",) * 2:
        taken, rooms = _filled(taken, rooms, offer)
    misfit = F.struct(F.abs(F.col("room") - F.col("size")).alias("misfit"), "rank", "doc_id", "size")
    last = _joined(taken, rooms, "source").where(f"copies < {most_copies} and abs(room - size) < room") \
        .groupBy("source").agg(F.min(misfit).alias("last"))
    seat = (F.col("doc_id") == F.col("last.doc_id")) & (F.col("size") == F.col("last.size"))
    copies = F.col("copies") + F.when(seat & (F.col("copies") < most_copies), 1).otherwise(0)
    return _joined(taken, last, "source").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _filled(ranked: DataFrame, rooms: DataFrame, offer: str) -> tuple[DataFrame, DataFrame]:
    """Take one more copy of documents that meet ``offer`` and fit, by rank,
    until one exceeds its source's room.

    Returns the documents with their ``copies`` and the room that is left."""
    offered = f"{offer} and size between 1 and room"
    fitting = _joined(ranked, rooms, "source").where(offered)
    running = Window.partitionBy("source").orderBy("interval")
    edges = fitting.groupBy("source", "interval").agg(F.sum("size").alias("words"), F.first("room").alias("room")) \
        .withColumn("before", F.sum("words").over(running) - F.col("words")).where("before <= room") \
        .groupBy("source").agg(F.max("interval").alias("edge"), F.max("before").alias("before"))
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    cuts = _joined(fitting, edges, "source").where("interval = edge") \
        .withColumn("upto", F.col("before") + F.sum("size").over(order)).where("upto <= room") \
        .groupBy("source").agg(F.max(F.struct("rank", "doc_id", "size")).alias("cut"), F.max("upto").alias("upto"))
    edges = stored(_joined(_joined(rooms, edges, "source"), cuts, "source").withColumn(
        "left", F.col("room") - F.coalesce("upto", "before", F.lit(0))).drop("before", "upto"), "rooms")
    by_rank = F.expr(f"{offered} and (interval < edge or "
                     "(interval = edge and coalesce(struct(rank, doc_id, size) <= cut, false)))")
    taken = _joined(ranked, edges, "source").withColumn("copies", F.col("copies") + F.when(by_rank, 1).otherwise(0))
    return taken.select(ranked.columns), edges.select("source", F.col("left").alias("room"))


def source_mixture(spark, folder: str) -> DataFrame:
    """Words each document gives to a mix with source weights 5, 2, 1."""
    mix = mixture(spark.read.parquet(f"{folder}/documents.parquet"), weights=(5, 2, 1), most_copies=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
