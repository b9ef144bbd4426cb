"""Removal of passages that occur earlier in the corpus.

A passage is a run of ``window`` consecutive words. Every word is removed that
lies in a window whose words also start at an earlier place: in a document
with a smaller ``doc_id``, or earlier in the same one.

Most windows occur once, so not all of them are compared. A difference cover
names a few offsets in a period such that, for any two places, one common
shift takes both to covered offsets. Short anchors are hashed at covered
places only (4 in 13 for 20 words); two equal windows always share an anchor
at the same distance from their starts. Only windows that hold an anchor seen
elsewhere are then hashed in full, which extends the anchor to the window,
and the first place of each hash is the one that stays.

Anchors and windows go to buckets by hash. A task first merges equal hashes
among its own texts and sends each once, so a passage that a third of all
documents share makes no large bucket.

A null or empty text has no words. Rows without a doc_id, and texts shorter
than the window, stay as they are. Rows that share a doc_id are told apart by
their text: the smaller hash counts as earlier, and equal rows as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.llm.batches import BUCKETED, bucket_count, dealt, unpacked

#: Perfect difference sets by period: each distance occurs once as a difference.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}

#: Hashes that a task merges before it sends them.
MERGED = 1_000_000


def _cover(window: int) -> tuple[int, np.ndarray]:
    """Length of an anchor, and whether each offset in the period is covered."""
    period = max(p for p in COVERS if p <= max(1, window * 2 // 3))
    covered = np.zeros(period, dtype=bool)
    covered[list(COVERS[period])] = True
    return window - period + 1, covered


def _places(words: w.Words) -> np.ndarray:
    return np.arange(len(words.start)) - np.repeat(words.first[:-1], np.diff(words.first))


def _distinct(value, doc, version, place) -> np.ndarray:
    """The order by hash and then by place, without places given twice (by equal rows)."""
    order = np.lexsort((place, version, doc, value))
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in (value, doc, version, place)])
    return order[new]


def _merged(parts: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Send each hash of these texts once, with its first place. Its other
    places are settled here and travel without one (``open`` is false)."""
    if not parts:
        return
    value, doc, version, place = (np.concatenate(x) for x in zip(*parts))
    order = _distinct(value, doc, version, place)
    same = value[order][1:] == value[order][:-1]
    first, several = np.ones(len(value), dtype=bool), np.zeros(len(value), dtype=bool)
    first[order[1:]] = ~same
    several[order[:-1]] = same & first[order[:-1]]
    order = np.sort(order)  # by document again, which compresses better than by hash
    value, doc, version, place, first, several = (x[order] for x in (value, doc, version, place, first, several))
    spread = np.where(first, value, w.mix(doc.astype(np.uint64) + place.astype(np.uint64)))
    rows = pa.table({"value": pa.array(value, mask=~first), "doc": doc, "version": version,
                     "place": place.astype(np.int32), "several": several})
    yield from dealt(rows, (spread % np.uint64(buckets)).astype(np.int32))


def _collected(found: Iterator[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for part in found:
        parts.append(part)
        size += len(part[0])
        if size >= MERGED:
            yield from _merged(parts, buckets)
            parts, size = [], 0
    yield from _merged(parts, buckets)


def _located(value, places, words, rows):
    """Hashes with the document, version and place of their first word."""
    doc = words.text_of_word()[places]
    return (value, rows.column("doc_id").to_numpy(zero_copy_only=False)[doc],
            rows.column("_version").to_numpy(zero_copy_only=False)[doc], _places(words)[places])


def _anchors(window: int, buckets: int):
    length, covered = _cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for rows in w.slices(batches):
                words = w.split(rows.column("text"))
                at = w.whole_runs(words, length)
                at = at[covered[_places(words)[at] % len(covered)]]
                yield _located(w.runs(w.hashes(words), length)[at], at, words, rows)
        yield from _collected(found(), buckets)
    return run


def _repeats(buckets: int, keep_first: bool):
    """Places whose hash occurs more than once, dealt to their documents'
    buckets; without the first one if ``keep_first``."""
    def run(table: pa.Table) -> pa.Table:
        rows = unpacked(table.column("batch"))
        settled = rows.column("value").is_null().to_numpy()
        own = rows.filter(pa.array(~settled))
        value, doc, version, place, several = (own.column(x).to_numpy() for x in
                                               ("value", "doc", "version", "place", "several"))
        order = _distinct(value, doc, version, place)
        same = value[order][1:] == value[order][:-1]
        later = np.append(False, same) if len(order) else np.zeros(0, dtype=bool)
        if keep_first:
            chosen = order[later]
        else:
            chosen = order[later | np.append(same, False) | several[order]] if len(order) else order
        rows = pa.concat_tables([own.take(pa.array(np.sort(chosen))), rows.filter(pa.array(settled))]) \
            .select(["doc", "version", "place"])
        out = list(dealt(rows, _bucket_of(rows.column("doc").to_numpy(), buckets)))
        return pa.Table.from_batches(out, pa.schema([("bucket", pa.int32()), ("batch", pa.binary())]))
    return run


def _bucket_of(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (w.mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _by_document(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in w.slices(batches, limit=16 << 20):
            yield from dealt(rows, _bucket_of(rows.column("doc_id").to_numpy(), buckets))
    return run


def _marked(rows: pa.RecordBatch, words: w.Words, places: pa.Table | None) -> np.ndarray:
    """Which words of ``rows`` are among ``places``."""
    marks = np.zeros(len(words.start) + 1, dtype=bool)
    if places is None or not places.num_rows or not rows.num_rows:
        return marks[:-1]
    def key(doc, version):
        return w.mix(doc.astype(np.uint64)) + version.astype(np.uint64)

    own = key(rows.column("doc_id").to_numpy(), rows.column("_version").to_numpy())
    order = np.argsort(own, kind="stable")
    theirs = key(places.column("doc").to_numpy(), places.column("version").to_numpy())
    place = places.column("place").to_numpy()
    at = np.searchsorted(own[order], theirs)
    while True:  # once more for each further row that is equal
        met = at < len(own)
        met[met] = own[order[at[met]]] == theirs[met]
        if not met.any():
            return marks[:-1]
        marks[words.first[order[at[met]]] + place[met]] = True
        at = at + 1


def _reach(marks: np.ndarray, back: int, forward: int) -> np.ndarray:
    """Words at most ``back`` before or ``forward`` after a marked one."""
    steps = np.zeros(len(marks) + 1, dtype=np.int64)
    at = np.flatnonzero(marks)
    np.add.at(steps, np.maximum(at - back, 0), 1)
    np.add.at(steps, np.minimum(at + forward + 1, len(marks)), -1)
    return np.cumsum(steps[:-1]) > 0


def _pieces(left: pa.Table, right: pa.Table) -> Iterator[tuple[pa.RecordBatch, w.Words, np.ndarray]]:
    texts, places = unpacked(left.column("batch")), unpacked(right.column("batch"))
    for rows in w.slices(texts.to_batches()) if texts is not None else ():
        words = w.split(rows.column("text"))
        yield rows, words, _marked(rows, words, places)


def _windows(window: int, buckets: int):
    """Hash the windows that hold a repeated anchor."""
    length, covered = _cover(window)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        def found():
            for rows, words, marks in _pieces(left, right):
                if marks.any():
                    at = w.whole_runs(words, window)
                    at = at[_reach(marks, len(covered) - 1, 0)[at]]
                    yield _located(w.runs(w.hashes(words), window)[at], at, words, rows)
        return pa.Table.from_batches(list(_collected(found(), buckets)),
                                     pa.schema([("bucket", pa.int32()), ("batch", pa.binary())]))
    return run


def _cut(window: int, schema: pa.Schema):
    """Remove the words of repeated windows, each with the space after it."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for rows, words, marks in _pieces(left, right):
            text = rows.column("text")
            removed = np.zeros(rows.num_rows, np.int64)
            if marks.any():
                gone = np.zeros(len(marks), dtype=bool)
                for i in np.unique(words.text_of_word()[marks]):
                    part = slice(words.first[i], words.first[i + 1])
                    gone[part] = _reach(marks[part], 0, window - 1)
                removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                steps = np.zeros(len(words.data) + 1, np.int8)
                ends = np.append(words.start[1:], len(words.data))
                ends = np.minimum(ends, words.text[1:][words.text_of_word()])
                np.add.at(steps, words.start[gone], 1)
                np.add.at(steps, ends[gone], -1)
                kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
                offsets = np.append(0, np.cumsum(kept))[words.text]
                text = pa.Array.from_buffers(pa.large_string(), rows.num_rows, [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept])])
                text = pa.compute.if_else(rows.column("text").is_valid(), text, None)
            values = {n: rows.column(n) for n in rows.schema.names} | {
                "text": text, "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)}
            out.append(pa.RecordBatch.from_arrays([values[f.name].cast(f.type) for f in schema], schema=schema))
        return pa.Table.from_batches(out, schema)
    return run


def without_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the counts
    ``n_words`` (before) and ``n_removed``; all other columns stay."""
    from pyspark.sql.pandas.types import to_arrow_schema

    plain = documents.drop("n_words", "n_removed")
    keyed = plain.where("doc_id is not null").withColumn("_version", F.xxhash64("text"))
    texts = keyed.select("doc_id", "_version", "text")
    buckets = bucket_count(texts)

    def repeats(hashed: DataFrame, keep_first: bool) -> DataFrame:
        return hashed.groupBy("bucket").applyInArrow(_repeats(buckets, keep_first), BUCKETED)

    def with_texts(rows: DataFrame, places: DataFrame):
        return rows.mapInArrow(_by_document(buckets), BUCKETED).groupBy("bucket").cogroup(places.groupBy("bucket"))

    anchors = repeats(texts.mapInArrow(_anchors(window, buckets), BUCKETED), keep_first=False)
    windows = with_texts(texts, anchors).applyInArrow(_windows(window, buckets), BUCKETED)
    counted = plain.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    kept = with_texts(keyed, repeats(windows, keep_first=True)).applyInArrow(
        _cut(window, to_arrow_schema(counted.schema)), counted.schema)
    unnamed = plain.where("doc_id is null").withColumns({
        "n_words": F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "n_removed": F.lit(0).cast("long")})
    return kept.unionByName(unnamed.fillna(0, ["n_words"]))


def repeated_passages(spark, folder: str) -> DataFrame:
    """Words left in each document once passages of 20 words that occur
    earlier in the corpus are removed, with a digest of the kept words."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = without_repeated_passages(documents, window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
