"""A quality score from how well a text compresses.

Two zstandard dictionaries are built, from good and from bad labelled texts. A
text is cut into blocks that are compressed alone, so that the dictionaries
and not the text's own start decide the sizes. The difference of the two
compressed sizes, over the text's length, is turned into a probability by a
logistic curve fitted on labelled texts that the dictionaries haven't seen.

Fitting reads at most ``SAMPLE`` labelled texts of each class, of at most
``LONGEST`` characters each: enough to fill the dictionaries. Scoring reads
whole texts. An empty or null text has no difference and gets the curve's
value there. A few labelled texts give a poor model, but a model; only where a
class has none, all scores are 0.5. Label rows that share an id and disagree
count as bad. Documents without an id can't be labelled, and aren't held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 3000
LONGEST = 20_000
DICTIONARY_BYTES = 64 << 10
BLOCK = 1000
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    middle: float


@cache
def _compressors(good: bytes, bad: bytes):
    out = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content)
        words.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_checksum=False, write_content_size=False))
    return out


def difference(good: bytes, bad: bytes, text: str | None) -> float:
    """Bytes saved by the good dictionary over the bad one, per byte of text."""
    data, saved = (text or "").encode(), 0
    with_good, with_bad = _compressors(good, bad)
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        saved += len(with_bad.compress(block)) - len(with_good.compress(block))
    return saved / (len(data) + 64)


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve of ``y`` on ``x``, by Newton's method
    with a light pull to zero, which keeps separable classes finite."""
    scale = x.std() or 1.0
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        pull = np.array([0.01, 0.0])
        step = np.linalg.solve(design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + np.diag(pull),
                               design.T @ (y - p) - pull * weights)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-9:
            break
    slope = weights[0] / scale
    return float(slope), float(-weights[1] / slope) if slope else 0.0


def fit(labelled: DataFrame) -> QualityModel | None:
    """Learn from ``text`` and ``quality`` (1 good, 0 bad); None if a class lacks texts."""
    texts: dict[int, list[bytes]] = {}
    for quality in (0, 1):
        rows = labelled.where((F.col("quality") == quality) & F.length("text").between(1, LONGEST)) \
            .orderBy(F.xxhash64("text"), "text").limit(SAMPLE).select("text").collect()
        texts[quality] = [r.text.encode() for r in rows]
    if not all(texts.values()):
        return None
    try:
        bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, t[::2]).as_bytes() for t in (texts[0], texts[1]))
    except zstandard.ZstdError:  # too little text to train on
        bad, good = (b"\n".join(t[::2])[:DICTIONARY_BYTES] for t in (texts[0], texts[1]))
    held = [(t.decode(), q) for q in texts for t in texts[q][1::2] or texts[q]]
    x, y = np.array([difference(good, bad, t) for t, _ in held]), np.array([q for _, q in held], float)
    return QualityModel(good, bad, *_curve(x, y))


def _score(model: QualityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if model is None:
                scores = np.full(rows.num_rows, 0.5)
            else:
                x = np.array([difference(model.good, model.bad, t.as_py()) for t in rows.column("text")])
                scores = 1 / (1 + np.exp(np.clip(-model.slope * (x - model.middle), -700, 700)))
            names = [n for n in rows.schema.names if n != "score"]
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(scores, pa.float64())],
                                             [*names, "score"])
    return run


def scored(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``score``, the probability that a text is good."""
    plain = documents.drop("score")
    return plain.mapInArrow(_score(model), plain.withColumn("score", F.lit(0.0)).schema)


def fold_of(doc_id: Column) -> Column:
    """0, 1 or 2, by a checksum of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def fitted(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from the labelled documents outside fold 1.

    The sample is drawn from the labels first, so only its texts are read."""
    usable = labels.where((fold_of(F.col("doc_id")) != 1) & F.col("quality").isin(0, 1)) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE)
             for q in (0, 1)]
    return fit(documents.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"))


def document_quality(spark, folder: str) -> DataFrame:
    """A quality score for every document; fold 1 is held out from fitting."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fitted(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(documents, model).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
