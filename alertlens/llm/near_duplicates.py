"""Groups of near-duplicate documents, by MinHash over word shingles.

Two documents are linked if their sets of distinct shingles (runs of
``shingle`` words, A-Z lower-cased) have a Jaccard similarity of at least
``percent`` / 100. A group is what links connect.

1. Documents with equal sets form a class; its smallest doc_id stands for it.
2. Circulant MinHash signs each class: one permutation gives a shingle its
   place on a ring, a second one ranks the places, and coordinate k of the
   signature is the lowest rank after shifting all places by k. A shingle
   therefore adds one contiguous slice of the second permutation. 32 bands of
   5 coordinates miss a pair at similarity 0.8 about 3 times in a million.
3. Classes that share a band are compared with the band's smallest member, its
   centre, on their full sets. Members that aren't linked to the centre, even
   indirectly, are compared with all others that share it. Pairs are never
   emitted: a task compares arrays, in chunks of 1,000 classes, and returns
   only the links that join groups.

A null or empty text has no shingles and is linked with nothing; a text of
fewer words than a shingle has one, the whole text. Of rows that share a
doc_id, each belongs to the group of its own text; rows without a doc_id are
linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.llm.graph import components
from alertlens.llm.storage import stored

BANDS, WIDTH = 32, 5
RING = 1 << 21
CHUNK = 1000
_ring: list[np.ndarray] = []


def shingle_sets(rows: pa.RecordBatch, shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = w.split(rows.column("text"), lower=True)
    hashes, counts = w.hashes(words), np.diff(words.first)
    at = w.whole_runs(words, shingle)
    values, starts = w.runs(hashes, shingle)[at], np.searchsorted(at, words.first)
    sets = [np.unique(values[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    for n in range(1, shingle):
        for i in np.flatnonzero(counts == n):
            sets[i] = w.runs(hashes[words.first[i]:words.first[i + 1]], n) + np.uint64(n)
    return sets


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """A hash for each band of each set's circulant signature."""
    size = BANDS * WIDTH
    if not _ring:
        ranks = np.random.default_rng(11).permutation(RING).astype(np.uint32)
        _ring.append(np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:size]), size))
    signatures = np.full((len(sets), size), RING, np.uint32)
    for own, values in zip(signatures, sets):
        places = (values % np.uint64(RING)).astype(np.int64)
        for at in range(0, len(places), 2048):
            np.minimum(own, _ring[0][places[at:at + 2048]].min(axis=0), out=own)
    parts = signatures.reshape(len(sets), BANDS, WIDTH).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(WIDTH):
        keys = w.mix(keys * np.uint64(RING + 1) + parts[:, :, k])
    return keys


def _sketch(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in w.slices(batches):
            sets = shingle_sets(rows, shingle)
            bands = _bands(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("version"), pa.array([len(x) for x in sets], pa.int64()),
                pa.array(np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
                pa.array(np.array([w.mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.ravel()),
            ], ["doc_id", "version", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in w.slices(batches):
            sets = pa.array([x.tobytes() for x in shingle_sets(rows, shingle)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["doc_id", "shingles"])
    return run


def _joining_links(percent: int):
    """Links that connect the classes of one table as all its links would.

    Only classes marked ``probe`` are compared with all others, and the first
    of the others' groups; without probes, that is the centre and then each
    class that is still apart from it. Returns those apart with no ``b``."""
    def run(table: pa.Table) -> pa.Table:
        centre = table.column("centre")[0].as_py()
        table = table.sort_by([("doc_id", "ascending")])
        docs, probe = table.column("doc_id").to_numpy(), table.column("probe").to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        starts = np.append(0, np.cumsum(sizes))
        values, number = np.unique(np.concatenate(sets), return_inverse=True)
        group, inside, links = np.arange(len(docs)), np.zeros(len(values), np.int32), []
        again = probe.any()
        first = int(np.searchsorted(docs, centre))
        for p in np.flatnonzero(probe) if again else [first, *np.delete(np.arange(len(docs)), first)]:
            if not again and p != first and group[p] == group[first]:
                continue
            own = number[starts[p]:starts[p + 1]]
            inside[own] = 1
            shared = np.add.reduceat(inside[number], starts[:-1])
            inside[own] = 0
            near = 100 * shared >= percent * (sizes + sizes[p] - shared)
            for other in np.unique(group[near]):
                if other != group[p]:
                    links.append((docs[p], docs[near & (group == other)][0]))
                    group[group == other] = group[p]
        apart = [] if again else docs[group != group[first]].tolist()
        return pa.table({"centre": pa.array([centre] * (len(links) + len(apart)), pa.int64()),
                         "a": pa.array([int(a) for a, _ in links] + apart, pa.int64()),
                         "b": pa.array([int(b) for _, b in links] + [None] * len(apart), pa.int64())})
    return run


def _links(texts: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect what full comparison of all ``pairs`` (centre,
    doc_id) and of all classes with a common centre would connect."""
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    centres = pairs.groupBy("centre").agg(F.count("*").alias("n")).withColumn("chunks", chunks)
    numbers = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    members = pairs.join(centres, "centre").select(
        "centre", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int").alias("chunk"), "doc_id")
    rows = members.unionByName(centres.select("centre", numbers, F.col("centre").alias("doc_id")))

    needed = pairs.select("doc_id").union(pairs.select("centre")).distinct()
    # Merged at every size: the ids needed grow with the documents, so their broadcast wouldn't last.
    sets = stored(texts.join(needed.hint("merge"), "doc_id", "left_semi").mapInArrow(
        _sets(shingle), "doc_id long, shingles binary"), "shingles")

    def compared(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.join(sets, "doc_id").groupBy(*keys).applyInArrow(
            _joining_links(percent), "centre long, a long, b long")

    links = stored(compared(rows.withColumn("probe", F.lit(False)), "centre", "chunk"), "links")
    # What is apart in its own chunk still has to meet the other chunks of the same centre.
    apart = links.where("b is null").join(centres.where("chunks > 1"), "centre")
    blocks = apart.groupBy("centre").agg(F.ceil(F.count("*") / CHUNK).alias("blocks"))
    apart = apart.join(blocks, "centre").select("centre", numbers, F.pmod(F.xxhash64("a"), "blocks").alias("block"),
                                                F.col("a").alias("doc_id"), F.lit(True).alias("probe"))
    others = members.join(blocks, "centre").select(
        "centre", "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        "doc_id", F.lit(False).alias("probe"))
    crossed = compared(apart.unionByName(others), "centre", "chunk", "block")
    return links.where("b is not null").unionByName(crossed).select("a", "b")


def near_duplicate_versions(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicate_groups`` with ``version``, the xxhash64 of each row's
    text, which tells rows that share a doc_id apart."""
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.withColumn("version", F.xxhash64("text")).mapInArrow(
        _sketch(shingle), "doc_id long, version long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("class"), F.first("bands").alias("bands")), "classes")
    banded = classes.select(F.col("class").alias("doc_id"), F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")) \
        .where("centre < last").drop("last")
    pairs = stored(banded.join(centres, "band").where("doc_id > centre").select("centre", "doc_id").distinct(), "pairs")
    groups = components(_links(texts, pairs, shingle, percent))
    group = F.coalesce("component", "class", "doc_id")
    return sketches.drop("bands").join(classes.drop("bands"), ["set_a", "set_b"], "left") \
        .withColumn("class", F.expr("if(n_shingles > 0 and doc_id is not null, class, null)")) \
        .join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .select("doc_id", "version", "n_shingles", group.alias("component_id"), (group.eqNullSafe(F.col("doc_id"))).alias("kept"))


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id of its group) and ``kept`` (it is that document)."""
    return near_duplicate_versions(documents, shingle, percent).drop("version")


def near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by 80 % or more."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(documents, shingle=2, percent=80)
