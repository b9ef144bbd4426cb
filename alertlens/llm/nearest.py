"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately, so ``k`` centroids each
name ``k * k`` cells. A query walks centroid pairs by summed distance, taken
from a heap, until the cells it has met hold a given share of all rows; all
rows in those cells are then ranked by their exact inner product.

The index is fitted on at most ``SAMPLE`` vectors and holds all rows. The
share is set on the same sample: the smallest that finds ``recall`` of the
true neighbours there. Vectors without structure need a large share, and
clustered ones a small one.

Rows and queries meet in groups of neighbouring cells. Groups are cut into
parts of at most ``PART`` rows and ``PART`` queries, so neither a common
vector nor a large query set fills a task.

Vectors that are null, all zeros, of another length than most, or that hold a
null or non-finite value take no part. Of rows that share a vec_id, the first by its vector counts.
Equal scores go by the smaller vec_id.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored

SAMPLE = 16_000
TRIALS = 400
MOST_CENTROIDS = 256
PART = 50_000


class MultiIndex(NamedTuple):
    halves: tuple[np.ndarray, np.ndarray]  # the centroids of each half
    counts: np.ndarray                     # rows in each cell
    share: float                           # of all rows, to be met by a query

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its centroids, less the half's own length."""
        cut = self.halves[0].shape[1]
        return tuple((c ** 2).sum(1) - 2 * part @ c.T
                     for part, c in zip((vectors[:, :cut], vectors[:, cut:]), self.halves))

    def reach(self, first: np.ndarray, second: np.ndarray) -> float:
        """The summed distance at which a query has met its share of the rows."""
        wanted, met = self.share * self.counts.sum(), 0
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, reach = [(first[a[0]] + second[b[0]], 0, 0)], -np.inf
        while heap and met < wanted:
            reach, i, j = heapq.heappop(heap)
            met += self.counts[a[i], b[j]]
            if j + 1 < len(b):
                heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
        return float(reach)


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    found = points[np.random.default_rng(3).choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmin((found ** 2).sum(1) - 2 * points @ found.T, axis=1)
        for c in np.unique(nearest):
            found[c] = points[nearest == c].mean(axis=0)
    return found


def _fitted(sample: np.ndarray, rows: int, neighbours: int, recall: float) -> MultiIndex:
    k = int(np.clip(np.sqrt(rows / 25), 1, min(MOST_CENTROIDS, len(sample))))
    cut = sample.shape[1] // 2
    index = MultiIndex((_centroids(sample[:, :cut], k), _centroids(sample[:, cut:], k)), np.zeros((k, k)), 1.0)
    first, second = index.distances(sample)
    cell = np.argmin(first, axis=1), np.argmin(second, axis=1)
    found = []
    for q in range(min(TRIALS, len(sample))):
        score = sample @ sample[q]
        score[q] = -np.inf
        true = np.argsort(-score)[:min(neighbours, len(sample) - 1)]
        away = first[q][cell[0]] + second[q][cell[1]]
        found.append(np.searchsorted(np.sort(away), away[true], side="right") / len(sample))
    ranks = np.concatenate(found) if len(sample) > 1 else np.ones(1)
    return index._replace(share=float(np.quantile(ranks, recall)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _cells(index: MultiIndex):
    def run(batches):
        for rows in batches:
            if rows.num_rows:
                cells = [pa.array(np.argmin(d, axis=1).astype(np.int32)) for d in index.distances(_matrix(rows.column("vector")))]
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("vector"), *cells],
                                                 ["vec_id", "vector", "a", "b"])
    return run


def _visits(index: MultiIndex, groups: int):
    """One row for each group of cells that a query has to see."""
    def run(batches):
        k = len(index.halves[0])
        group = np.arange(k) * groups // k
        for rows in batches:
            if not rows.num_rows:
                continue
            vectors = _matrix(rows.column("vector"))
            first, second = index.distances(vectors)
            # Matrix products of other shapes can differ in the last bits; the slack keeps the last cell within reach.
            slack = 1e-9 * ((vectors ** 2).sum(1) + sum((c ** 2).sum(1).max() for c in index.halves))
            reach = np.array([index.reach(a, b) for a, b in zip(first, second)]) + slack
            near = first + second.min(axis=1)[:, None] <= reach[:, None]
            seen = np.array([np.bincount(group[n], minlength=groups) > 0 for n in near])
            query, to = np.nonzero(seen)
            yield pa.RecordBatch.from_arrays([
                rows.column("vec_id").take(pa.array(query)), rows.column("vector").take(pa.array(query)),
                pa.array(reach[query]), pa.array(to.astype(np.int32))], ["query_id", "vector", "reach", "group"])
    return run


def _ranked(index: MultiIndex, neighbours: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            queries, rows = _matrix(left.column("vector")), _matrix(right.column("vector"))
            ids, own = right.column("vec_id").to_numpy(), left.column("query_id").to_numpy()
            a, b = right.column("a").to_numpy(), right.column("b").to_numpy()
            reach = left.column("reach").to_numpy()
            for at in range(0, len(queries), 128):
                block = queries[at:at + 128]
                first, second = index.distances(block)
                scores = block @ rows.T
                met = first[:, a] + second[:, b] <= reach[at:at + 128, None]
                scores[~met | (ids == own[at:at + 128, None])] = -np.inf
                for q, score in enumerate(scores):
                    few = min(neighbours, len(score))
                    least = np.partition(score, len(score) - few)[len(score) - few]
                    near = np.flatnonzero((score >= least - 1e-9 * max(1, abs(least))) & (score > -np.inf)
                                          if np.isfinite(least) else score > -np.inf)
                    exact = (rows[near] * block[q]).sum(axis=1)  # the same order of sums for equal vectors
                    best = near[order := np.lexsort((ids[near], -exact))[:neighbours]]
                    found.append((np.full(len(best), own[at + q]), ids[best], exact[order]))
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))
    return run


def nearest(vectors: DataFrame, is_query: str, neighbours: int = 20, recall: float = 0.96) -> DataFrame:
    """The nearest other rows of each row of ``vectors`` (vec_id, embedding)
    that meets the condition ``is_query``: query_id, rank, vec_id and score."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return empty
    usable = usable.where(F.size("vector") == lengths[0].n).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = np.array([r.vector for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()])
    index = _fitted(sample, lengths[0]["count"], neighbours, recall)
    rows = stored(usable.mapInArrow(_cells(index), "vec_id long, vector array<double>, a int, b int"), "cells")
    counts = np.zeros_like(index.counts)
    for r in rows.groupBy("a", "b").count().collect():  # at most MOST_CENTROIDS squared
        counts[r.a, r.b] = r["count"]
    index = index._replace(counts=counts)

    k, groups = len(counts), min(len(counts), max(8, int(counts.sum()) // PART))
    queries = stored(rows.where(is_query).mapInArrow(
        _visits(index, groups), "query_id long, vector array<double>, reach double, group int"), "visits")

    def parts(frame: DataFrame) -> DataFrame:
        return frame.groupBy("group").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))

    grouped = rows.withColumn("group", F.floor(F.col("a") * groups / k).cast("int"))
    row_parts, query_parts = parts(grouped).withColumnRenamed("parts", "rows"), parts(queries).withColumnRenamed("parts", "queries")
    sizes = F.broadcast(row_parts.join(query_parts, "group"))  # at most MOST_CENTROIDS rows

    def each(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = queries.join(sizes, "group").withColumn("q", F.pmod(F.xxhash64("query_id"), "queries").cast("int")) \
        .withColumn("r", each("rows")).drop("rows", "queries")
    right = grouped.join(sizes, "group").withColumn("r", F.pmod(F.xxhash64("vec_id"), "rows").cast("int")) \
        .withColumn("q", each("queries")).drop("rows", "queries")
    found = left.groupBy("group", "r", "q").cogroup(right.groupBy("group", "r", "q")).applyInArrow(
        _ranked(index, neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose vec_id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")
