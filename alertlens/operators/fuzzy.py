"""Resolving place lines that match no gazetteer name exactly.

The outside geocoder searched free text; the gazetteer join only matches
exact keys. This step recovers the common near misses in four passes over
the distinct unmatched keys (never over alert rows):

1. canonical keys: accents folded, street-type abbreviations expanded,
   filler such as a leading 'near' or a trailing 'exit 6' dropped, then an
   exact join;
2. the longest name that stands inside the line, such as a street after
   'rt @desk:'; two different names of that length leave the line unresolved;
3. candidates that share a piece of the name, near its place there. A name is
   cut into one piece more than the edits allowed, so one piece is free of
   edits and no name within the distance is missed (an equi-join on pieces,
   so no key is compared with every name);
4. the candidate with the smallest edit distance relative to length wins,
   when it is close enough and holds the same numbers: other digits name
   another street. If several places are equally near, none wins.

Names that several positions share, or that stand at (0, 0), resolve nothing.
Resolved keys are joined back to the alerts by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.operators.geocode import normalise_gazetteer

# Accented Latin letters and their plain forms, position by position.
ACCENTED = "àáâãäåèéêëìíîïòóôõöùúûüýÿñç"
PLAIN = "aaaaaaeeeeiiiiooooouuuuyync"

# Street-type abbreviations and their full words.
ABBREVIATIONS = {
    "st": "street", "ave": "avenue", "av": "avenue", "ln": "lane", "pl": "place",
    "blvd": "boulevard", "pkwy": "parkway", "rd": "road", "dr": "drive",
    "expy": "expressway", "hwy": "highway", "sq": "square", "ter": "terrace",
    "ct": "court", "pk": "park", "br": "bridge", "tpke": "turnpike",
}

# Words that say what kind of place it is, not which one; a name of these alone is not looked for inside lines.
GENERIC_WORDS = sorted(set(ABBREVIATIONS.values()) | {
    "&", "and", "at", "near", "of", "the", "exit", "plaza", "pier", "tunnel", "terminal", "station"})

MAX_RELATIVE_DISTANCE = 0.2


def canonical_key(key: Column) -> Column:
    """Accents folded, punctuation dropped, abbreviations expanded, filler removed."""
    folded = F.translate(key, ACCENTED, PLAIN)
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(folded, "[^a-z0-9& ]", " "), " +", " "))
    abbreviations = F.create_map(*[F.lit(x) for kv in ABBREVIATIONS.items() for x in kv])
    words = F.transform(F.split(cleaned, " "), lambda w: F.coalesce(F.element_at(abbreviations, w), w))
    joined = F.array_join(words, " ")
    without_filler = F.regexp_replace(F.regexp_replace(joined, "^(near|at) ", ""), " exit [0-9]+$", "")
    return F.trim(without_filler)


def _distinctive_words(canonical: Column) -> Column:
    generic = F.array(*[F.lit(w) for w in GENERIC_WORDS])
    return F.filter(F.split(canonical, " "), lambda w: (F.length(w) >= 3) & ~F.array_contains(generic, w))


def names_inside(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The longest of ``names`` among the runs of words of each line
    (``place_key``, ``canon``), where one alone is longest and clear."""
    names = names.filter(F.size(_distinctive_words(F.col("g_canon"))) > 0)
    counts = F.broadcast(names.select(F.size(F.split("g_canon", " ")).alias("n")).distinct())  # a few numbers
    words = F.split("canon", " ")
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - F.col("n") + 1),
                       lambda at: F.array_join(F.slice(words, at, F.col("n")), " "))
    found = (lines.withColumn("n", F.explode(F.sequence(F.lit(1), F.size(words)))).join(counts, "n")
             .select("place_key", F.length("canon").alias("size"), F.explode(F.array_distinct(runs)).alias("g_canon"))
             .join(names, "g_canon"))
    longest = Window.partitionBy("place_key").orderBy(F.length("g_canon").desc())
    return (found.withColumn("_rank", F.rank().over(longest)).filter(F.col("_rank") == 1)
            .groupBy("place_key").agg(
                F.count(F.lit(1)).alias("_n"), F.bool_or("unclear").alias("_unclear"), F.min("g_key").alias("p_key"),
                F.min("g_lat").alias("p_lat"), F.min("g_lng").alias("p_lng"),
                F.min(1 - F.length("g_canon") / F.col("size")).alias("p_distance"))
            .filter((F.col("_n") == 1) & ~F.col("_unclear")).drop("_n", "_unclear"))


def numbers(canonical: str) -> Column:
    """The numbers in a name; other numbers mean another place."""
    return F.regexp_extract_all(canonical, F.lit("[0-9]+"), 0)


def allowed_edits(length: Column) -> Column:
    """The edits allowed between two texts of which the longer has this length."""
    return F.floor(length * MAX_RELATIVE_DISTANCE + 1e-9).cast("int")


def edits_within(a: str, b: str, most: str) -> Column:
    """The edits between two texts, or -1 if there are more than ``most``, which is found out sooner."""
    return F.expr(f"levenshtein({a}, {b}, {most})")


def _piece_start(piece: Column) -> Column:
    """Where a piece of a name of ``size`` characters starts, from 0, when cut for ``edits``."""
    return F.floor(piece * F.col("size") / (F.col("edits") + 1)).cast("int")


def name_pieces(names: DataFrame) -> DataFrame:
    """``names`` with each ``part`` of ``g_canon``, for every number of edits
    that a line of a similar length may have."""
    longest_line = F.floor(F.col("size") / (1 - MAX_RELATIVE_DISTANCE) + 1e-9)
    start, end = _piece_start(F.col("piece")), _piece_start(F.col("piece") + 1)
    return (names.withColumn("size", F.length("g_canon"))
            .withColumn("edits", F.explode(F.sequence(allowed_edits(F.col("size")), allowed_edits(longest_line))))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
            .withColumn("part", F.substring("g_canon", start + 1, end - start)))


def line_pieces(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each ``part`` of ``canon`` where a piece of a name of one of ``sizes``
    can stand. Edits before a piece shift it by one each at most, and so do
    those after it, seen from the end; a piece with more edits on one side
    than pieces leaves another free of edits on the other side. A part that
    stands at two such places comes twice: that is rare, and a distinct over so
    many rows costs more than it saves."""
    length, piece, edits = F.length("canon"), F.col("piece"), F.col("edits")
    start, longer = _piece_start(piece), length - F.col("size")
    width = _piece_start(piece + 1) - start
    first = start + F.greatest(-piece, longer - (edits - piece), -start)
    last = F.least(start + F.least(piece, longer + (edits - piece)), length - width)
    return (lines.filter(length > 0)
            .withColumn("size", F.explode(F.sequence(
                F.ceil(length * (1 - MAX_RELATIVE_DISTANCE) - 1e-9).cast("int"),
                F.floor(length / (1 - MAX_RELATIVE_DISTANCE) + 1e-9).cast("int"))))
            .join(sizes, "size")
            .withColumn("edits", allowed_edits(F.greatest(length, F.col("size"))))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
            .filter(first <= last)
            .withColumn("at", F.explode(F.sequence(first, last)))
            .withColumn("part", F.substring("canon", F.col("at") + 1, width))
            .select("place_key", "canon", "size", "edits", "piece", "part"))


def fuzzy_geocode(located: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For rows of ``geocode`` without a match, find the gazetteer name the
    place line most likely means. Returns one row per such alert: id,
    location, place_key, resolved_key, lat, lng, method ('canonical', 'partial' or
    'fuzzy', null when unresolved) and distance (relative edit distance, or the
    share of the line outside a partial match)."""
    names = (normalise_gazetteer(gazetteer).filter(F.col("place_key") != "")
             .groupBy(canonical_key(F.col("place_key")).alias("g_canon"))
             .agg((F.bool_or("ambiguous") | (F.count_distinct("lat", "lng") != 1)
                   | F.bool_or((F.col("lat") == 0) & (F.col("lng") == 0))).alias("unclear"),
                  F.min("place_key").alias("g_key"), F.min("lat").alias("g_lat"), F.min("lng").alias("g_lng"))
             .withColumn("unclear", F.coalesce("unclear", F.lit(True))))
    misses = located.filter(~F.col("matched") & ~F.col("ambiguous") & (F.col("place_key") != ""))
    keys = misses.select("place_key").distinct().withColumn("canon", canonical_key(F.col("place_key")))

    exact = names.select(F.col("g_canon").alias("canon"), "unclear",
                         *[F.when(~F.col("unclear"), F.col(f"g_{c}")).alias(f"c_{c}") for c in ("key", "lat", "lng")])
    by_canon = keys.join(exact, "canon", "left")
    inside = names_inside(by_canon.filter(F.col("unclear").isNull()).select("place_key", "canon"), names)
    by_canon = by_canon.join(inside, "place_key", "left")
    rest = by_canon.filter(F.col("unclear").isNull() & F.col("p_key").isNull()).select("place_key", "canon")
    names = names.filter(~F.col("unclear"))
    names = names.filter(F.col("g_canon") != "").select("g_key", "g_canon", "g_lat", "g_lng")
    sizes = F.broadcast(names.select(F.length("g_canon").alias("size")).distinct())  # a few numbers
    scored = (line_pieces(rest, sizes).join(name_pieces(names), ["size", "edits", "piece", "part"])
              .filter(edits_within("canon", "g_canon", "edits") >= 0)
              .withColumn("distance", F.levenshtein("canon", "g_canon") / F.greatest(F.length("canon"), F.length("g_canon")))
              .filter((F.col("distance") <= MAX_RELATIVE_DISTANCE) & (numbers("canon") == numbers("g_canon"))))
    nearest = F.rank().over(Window.partitionBy("place_key").orderBy("distance"))
    best = (scored.withColumn("_rank", nearest).filter(F.col("_rank") == 1).groupBy("place_key").agg(
        F.min("g_key").alias("f_key"), F.min("g_lat").alias("f_lat"), F.min("g_lng").alias("f_lng"),
        F.min("distance").alias("distance"), F.count_distinct("g_lat", "g_lng").alias("_places"))
        .filter("_places = 1").drop("_places"))

    resolved = by_canon.join(best, "place_key", "left").select(
        "place_key",
        F.coalesce("c_key", "p_key", "f_key").alias("resolved_key"),
        F.coalesce("c_lat", "p_lat", "f_lat").alias("r_lat"),
        F.coalesce("c_lng", "p_lng", "f_lng").alias("r_lng"),
        F.when(F.col("c_key").isNotNull(), "canonical").when(F.col("p_key").isNotNull(), "partial")
        .when(F.col("f_key").isNotNull(), "fuzzy").alias("method"),
        F.when(F.col("c_key").isNotNull(), 0.0).otherwise(F.coalesce("p_distance", "distance")).alias("distance"))
    return (misses.select("id", "location", "place_key").join(resolved, "place_key", "left")
            .select("id", "location", "place_key", "resolved_key", F.col("r_lat").alias("lat"),
                    F.col("r_lng").alias("lng"), "method", "distance"))
