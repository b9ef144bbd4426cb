"""Hard negatives: rows of another label that are almost as near to an anchor
as its own kind, found with coordinate pruning.

A first search finds each anchor's positives, the nearest rows of its label. A
second one finds, for each positive, the nearest rows of other labels whose
score lies within a band below the positive's.

Both search rows in buckets of similar length, longest first. A row can only
reach a score if its direction is near enough to the anchor's, which confines
each of its coordinates to a range. A bucket holds sorted lists of its rows'
coordinates; the ranges of the anchor's largest coordinates (its focus) cut
pieces out of them, and only rows found in all pieces are verified with exact
products. The score to reach rises as better rows turn up. Where ranges leave
most rows of a bucket in, as with vectors of little structure, the anchors are
verified against the whole bucket at once.

Rows and anchors meet in parts of bounded size, and no row is left out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.nearest import _matrix
from alertlens.llm.storage import stored

BUCKET = 4096
FOCUS = 4
PART = 50_000
FOUND = "anchor_id long, band int, vec_id long, score double"


class Bucket:
    """Rows of similar length with one sorted list for each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.rows, self.longest = ids, labels, rows, lengths[0]
        self.directions = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        if axis not in self.lists:
            order = np.argsort(self.directions[:, axis])
            self.lists[axis] = order, self.directions[order, axis]
        return self.lists[axis]

    def pieces(self, direction: np.ndarray, axes: np.ndarray, cosine: float) -> list[np.ndarray]:
        """For each axis, the rows whose coordinate allows this cosine with ``direction``."""
        found = []
        for axis in axes:
            order, values = self.sorted_list(axis)
            at = direction[axis]
            spread = np.sqrt(max(0.0, 1 - at * at) * max(0.0, 1 - cosine * cosine)) + 1e-9
            low = -1.1 if -at >= cosine else at * cosine - spread
            high = 1.1 if at >= cosine else at * cosine + spread
            found.append(order[np.searchsorted(values, low):np.searchsorted(values, high, side="right")])
        return found


def _buckets(part: pa.Table) -> list[Bucket]:
    ids, labels, rows = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"))
    lengths = np.sqrt((rows ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[o], labels[o], rows[o], lengths[o]) for o in np.split(order, range(BUCKET, len(order), BUCKET))]


class Best:
    """The first ``most`` rows of each of an anchor's bands, and the score that a new row must reach."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = np.where(low <= high, low, np.inf), high, most
        self.ids = [np.zeros(0, np.int64)] * len(low)
        self.scores = [np.zeros(0)] * len(low)
        self.needed = self.low.min(initial=np.inf)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(ids):
            return
        for band, (low, high) in enumerate(zip(self.low, self.high)):
            within = (scores >= low) & (scores <= high)
            every, score = np.append(self.ids[band], ids[within]), np.append(self.scores[band], scores[within])
            first = np.lexsort((every, -score))[:self.most]
            self.ids[band], self.scores[band] = every[first], score[first]
        self.needed = min(s[-1] if len(s) == self.most else low for s, low in zip(self.scores, self.low))


def _searched(same_label: bool, most: int):
    def run(anchors: pa.Table, part: pa.Table) -> pa.Table:
        own, labels = anchors.column("anchor_id").to_numpy(), anchors.column("anchor_label").to_numpy()
        vectors = _matrix(anchors.column("anchor")) if len(own) else np.zeros((0, 1))
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        focus = np.argsort(-abs(directions), axis=1)[:, :FOCUS]
        best = [Best(np.array(low), np.array(high), most)
                for low, high in zip(anchors.column("low").to_pylist(), anchors.column("high").to_pylist())]

        def verified(a: int, bucket: Bucket, rows: np.ndarray, scores: np.ndarray) -> None:
            # Products of other shapes can differ in the last bits, so scores are added up again in one order.
            near = scores >= best[a].needed - 1e-9 * lengths[a] * bucket.longest
            rows = rows[near & (bucket.ids[rows] != own[a]) & ((bucket.labels[rows] == labels[a]) == same_label)]
            best[a].add(bucket.ids[rows], (bucket.rows[rows] * vectors[a]).sum(axis=1))

        for bucket in _buckets(part) if len(own) and part.num_rows else []:
            every, open_anchors = np.arange(len(bucket.ids)), []
            for a in range(len(own)):
                reach = lengths[a] * bucket.longest
                if best[a].needed > reach * (1 + 1e-9):
                    continue
                cosine = best[a].needed / reach if reach > 0 else -1.0
                # Ranges can only leave rows out when the cosine is well above that of unrelated vectors.
                pieces = bucket.pieces(directions[a], focus[a], cosine) if cosine > 0 else [every]
                if min(map(len, pieces)) > len(every) // 4:
                    open_anchors.append(a)
                    continue
                met = np.bincount(np.concatenate(pieces), minlength=len(every))
                rows = np.flatnonzero(met == len(pieces))
                verified(a, bucket, rows, bucket.rows[rows] @ vectors[a])
            for at in range(0, len(open_anchors), 256):
                block = open_anchors[at:at + 256]
                for a, scores in zip(block, vectors[block] @ bucket.rows.T):
                    verified(a, bucket, every, scores)
        found = [(own[a], band, i, s) for a, b in enumerate(best) for band in range(len(b.ids)) for i, s in zip(b.ids[band], b.scores[band])]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                        ["anchor_id", "band", "vec_id", "score"])
    return run


def _first(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The first ``most`` rows for each anchor and band."""
    def part(column: str, of: str):
        return F.pmod(F.xxhash64(column), of).cast("int")

    def each(of: str):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    parts = F.ceil(F.count("*") / PART).cast("int")
    if same_label:  # an anchor only meets its own label's rows
        left, right = anchors.withColumn("lane", F.col("anchor_label")), rows.withColumn("lane", F.col("label"))
        sizes = left.groupBy("lane").agg(parts.alias("anchor_parts")).join(right.groupBy("lane").agg(parts.alias("row_parts")), "lane")
        left, right, keys = left.join(sizes, "lane"), right.join(sizes, "lane"), ["lane", "a", "r"]
    else:
        sizes = {"anchor_parts": F.lit(anchors.agg(parts).first()[0]), "row_parts": F.lit(rows.agg(parts).first()[0])}
        left, right, keys = anchors.withColumns(sizes), rows.withColumns(sizes), ["a", "r"]
    left = left.withColumn("a", part("anchor_id", "anchor_parts")).withColumn("r", each("row_parts"))
    right = right.withColumn("r", part("vec_id", "row_parts")).withColumn("a", each("anchor_parts"))
    found = left.drop("anchor_parts", "row_parts").groupBy(*keys).cogroup(
        right.drop("anchor_parts", "row_parts").groupBy(*keys)).applyInArrow(_searched(same_label, most), FOUND)
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label) that meets
    ``is_anchor`` and each of its ``positives`` nearest rows of the same label:
    the nearest ``negatives`` rows of other labels that score between the two
    ``percent`` of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Scores are inner products in double precision; equal
    ones go by the smaller vec_id. A pair without a row in its band gives none,
    so positives with a negative score give none. Rows with a null vec_id or
    label, or whose vector is null, empty or of another length than most, or
    holds a null or non-finite value, take no part. Of rows that share a
    vec_id, the first by label and vector counts.
    """
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")) \
        .where("vec_id is not null and label is not null and size(vector) > 0 "
               "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    usable = usable.where(F.size("vector") == (lengths[0].n if lengths else 0))
    rows = stored(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                  .select("vec_id", "row.label", "row.vector"), "vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                           F.col("vector").alias("anchor"))
    anywhere = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    near = stored(_first(anchors.withColumns(anywhere), rows, True, positives), "positives")

    def limit(share: int):
        return F.transform("near", lambda p: p["score"] * share / 100)

    bands = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    asked = anchors.join(bands, "anchor_id").withColumns({"low": limit(percent[0]), "high": limit(percent[1])}).drop("near")
    found = _first(asked, rows, False, negatives)
    kinds = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(kinds, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
