"""Ranked gazetteer places for lines typed into a search box.

A typed line may be misspelled, cut off, wrapped in other words or name two
places, so every run of its words is looked up, as letters without spaces:
a misplaced space then costs nothing. A run fits a name

- when both have the same letters (no edits);
- when two neighbouring letters are swapped (one edit);
- within the distance that ``fuzzy`` allows, with the same numbers.

A name that begins with the whole line fits it without edits. A fit gives way
to another name that fits the same words, or more around them, with fewer
edits. Runs inside an exactly fitting one are therefore never compared, and
each distinct run is compared once, however many lines hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.operators.fuzzy import (MAX_RELATIVE_DISTANCE, canonical_key, edits_within, line_pieces, name_pieces,
                                       numbers)
from alertlens.sinks.interim import stored


def place_words(key: Column) -> Column:
    """A place key as plain words: canonical, combining accents dropped, 'and' as '&'."""
    return F.regexp_replace(canonical_key(F.regexp_replace(key, "\\p{M}", "")), "\\band\\b", "&")


def _letters(words: Column) -> Column:
    return F.replace(words, F.lit(" "), F.lit(""))


def place_names(gazetteer: DataFrame) -> DataFrame:
    """One row per name as words, with its position if it has exactly one."""
    pair = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.struct("lat", "lng"))
    return (gazetteer.select(place_words(tx.place_key(F.col("place"))).alias("name"), pair.alias("pair"))
            .filter("name <> ''").groupBy("name").agg(F.min("pair").alias("low"), F.max("pair").alias("high"))
            .select("name", _letters(F.col("name")).alias("letters"),
                    *[F.when(F.col("low") == F.col("high"), F.col(f"low.{c}")).alias(c) for c in ("lat", "lng")]))


def _runs(lines: DataFrame, longest: int) -> DataFrame:
    """Every run of words (``first`` to ``last``) that a name of up to ``longest``
    letters may fit. None starts or ends with '&', which joins two places."""
    words = F.split("words", " ")
    reach = int(longest / (1 - MAX_RELATIVE_DISTANCE)) + 1
    return (lines.withColumn("first", F.explode(F.sequence(F.lit(1), F.size(words))))
            .withColumn("last", F.explode(F.sequence("first", F.least(F.size(words), F.col("first") + reach - 1))))
            .withColumn("run", F.array_join(F.slice(words, F.col("first"), F.col("last") - F.col("first") + 1), ""))
            .filter((F.length("run") <= reach) & ~F.col("run").startswith("&") & ~F.col("run").endswith("&")).select("place_key", "size", "first", "last", "run"))


def _misspelled(runs: DataFrame, names: DataFrame) -> DataFrame:
    """``run``, ``name`` and ``edits`` for the names near each distinct run."""
    n = F.length("run")
    swapped = runs.filter(n > 1).withColumn("at", F.explode(F.sequence(F.lit(1), n - 1))).select("run", F.concat(
        F.expr("left(run, at - 1)"), F.expr("substr(run, at + 1, 1)"), F.expr("substr(run, at, 1)"), F.expr("substr(run, at + 2)")).alias("letters"))
    swapped = swapped.join(names, "letters").select("run", "name", "letters", F.lit(1).alias("edits"))
    sizes = F.broadcast(names.select(F.length("letters").alias("size")).distinct())  # a few numbers
    pieces = line_pieces(runs.select(F.col("run").alias("place_key"), F.col("run").alias("canon")), sizes)
    near = (pieces.join(name_pieces(names.select("name", F.col("letters").alias("g_canon"))), ["size", "edits", "piece", "part"])
            .select(F.col("canon").alias("run"), "name", F.col("g_canon").alias("letters"),
                    edits_within("canon", "g_canon", "edits").alias("edits"))
            .filter(F.col("edits") >= 0))
    return (near.unionByName(swapped).filter(numbers("run") == numbers("letters"))
            .groupBy("run", "name").agg(F.min("edits").alias("edits")))


def _beginnings(names: DataFrame, most: int) -> DataFrame:
    """For each beginning of a name, the ``most`` shortest names that go on from it."""
    begun = (names.filter(F.length("letters") > 1)
             .withColumn("n", F.explode(F.sequence(F.lit(1), F.length("letters") - 1)))
             .select(F.expr("left(letters, n)").alias("run"), "name", F.length("letters").alias("length")))
    order = Window.partitionBy("run").orderBy("length", "name")
    return begun.withColumn("_at", F.row_number().over(order)).filter(F.col("_at") <= most).select("run", "name")


def suggest(keys: DataFrame, gazetteer: DataFrame, most: int = 10) -> DataFrame:
    """For each distinct ``place_key`` of ``keys``, up to ``most`` names that it
    may mean, best first: place_key, rank, name, lat and lng (null unless the
    name has one position).

    A name's score is the share of letters that agree, of the longer of line
    and name; equal scores are ordered by name. Null and empty keys, and lines
    without any fitting name, give no row."""
    names = stored(place_names(gazetteer), "place-names")
    longest = names.agg(F.max(F.length("letters"))).first()[0] or 1
    lines = (keys.select("place_key").filter("place_key <> ''").distinct()
             .withColumn("words", place_words(F.col("place_key"))).filter("words <> ''")
             .withColumn("size", F.length(_letters(F.col("words")))))
    runs = stored(_runs(lines, longest), "runs")

    same = runs.join(names.select(F.col("letters").alias("run"), "name"), "run") \
        .select("place_key", "size", "first", "last", "run", "name", F.lit(0).alias("edits"))
    whole = lines.select("place_key", "size", F.lit(1).alias("first"), F.size(F.split("words", " ")).alias("last"),
                         _letters(F.col("words")).alias("run"))
    begun = whole.join(_beginnings(names, most), "run") \
        .select("place_key", "size", "first", "last", "run", "name", F.lit(0).alias("edits"))
    exact = stored(same.unionByName(begun), "exact-fits")

    def wider(spans: str, fewer: Column) -> Column:
        return F.exists(F.coalesce(spans, F.array()), lambda s: (s["first"] <= F.col("first")) & (s["last"] >= F.col("last")) & fewer(s))

    spans = exact.groupBy("place_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    open_runs = stored(runs.join(spans, "place_key", "left").filter(~wider("spans", lambda s: F.lit(True))).drop("spans"), "open-runs")
    # a run becomes a hundred rows, so its few bytes must not be gathered into few tasks
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    misspelled = stored(_misspelled(open_runs.select("run").repartition(parts, "run").distinct(), names), "near-names")  # read twice below
    near = open_runs.join(misspelled, "run")
    fewest = near.groupBy("place_key", "first", "last").agg(F.min("edits").alias("edits")) \
        .groupBy("place_key").agg(F.collect_list(F.struct("first", "last", "edits")).alias("spans"))
    near = near.join(fewest, "place_key").filter(~wider("spans", lambda s: s["edits"] < F.col("edits"))).drop("spans")

    length = F.length(_letters(F.col("name")))
    cut = (F.col("edits") == 0) & (F.length("run") < length)
    agree = F.when(cut, F.length("run")).otherwise(F.greatest(F.length("run"), length) - F.col("edits"))
    scored = exact.unionByName(near).groupBy("place_key", "name").agg(F.max(agree / F.greatest("size", length)).alias("score"))
    best = Window.partitionBy("place_key").orderBy(F.desc("score"), "name")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.join(names, "name").select("place_key", "rank", "name", "lat", "lng")
