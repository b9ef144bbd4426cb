"""Compressed, searchable files of token ids.

A shard holds the ids of consecutive documents as a wavelet matrix: one
bit-plane per bit of an id, highest first, each plane ordered by the bits
above it (zeros before ones). With the count of ones before every 4,096th
bit, a plane gives rank in one step and select by bisection, so a shard tells
the id at a place, how often an id occurs before a place and where it occurs
next, without restoring the ids. Planes are compressed one by one.

Layout, little-endian: the magic ``WVM1``; unsigned 32-bit numbers of planes,
documents and bytes per compressed part; then the parts, zstandard-compressed:
doc_ids (int64), document starts and the end (uint64), and the planes. Where
there are fewer doc_ids than documents, the last documents have none.

Shards are written as rows of a Parquet table: Spark commits them together,
on any store, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import stored
from alertlens.llm.tokens import encoder, vocabulary_file
from alertlens.llm.words import slices

MAGIC = b"WVM1"
SHARD_TOKENS = 1 << 20
STEP = 4096


def write_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, planes: int) -> bytes:
    """A shard of documents with these ``lengths``; those beyond ``doc_ids`` have no id."""
    parts, compress = [], zstandard.ZstdCompressor(level=1).compress
    parts.append(doc_ids.astype("<i8").tobytes())
    parts.append(np.append(0, np.cumsum(lengths)).astype("<u8").tobytes())
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    for bit in reversed(range(planes)):
        ones = (ids >> bit & 1).astype(bool)
        parts.append(np.packbits(ones, bitorder="little").tobytes())
        ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
    parts = [compress(x) for x in parts]
    return b"".join([MAGIC, struct.pack(f"<{len(parts) + 2}I", planes, len(lengths), *map(len, parts)), *parts])


class Shard:
    """Access to one shard's ids."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        planes, documents = struct.unpack_from("<2I", data, 4)
        sizes = struct.unpack_from(f"<{planes + 2}I", data, 12)
        at, parts, restore = 12 + 4 * len(sizes), [], zstandard.ZstdDecompressor().decompress
        for size in sizes:
            parts.append(restore(data[at:at + size]))
            at += size
        self.doc_ids, self.starts = np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<u8").astype(np.int64)
        self.length = int(self.starts[-1])
        self.planes = [np.frombuffer(x, np.uint8) for x in parts[2:]]
        self._before, self._zeros = None, None

    def _ranks(self) -> None:
        if self._before is None:
            step = STEP // 8
            self._before = [np.append(0, np.cumsum(np.add.reduceat(
                np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), step)))) if len(p) else np.zeros(1, np.int64)
                for p in self.planes]
            self._zeros = [self.length - int(x[-1]) for x in self._before]

    def _ones(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        self._ranks()
        block, bits = place // STEP, self.planes[plane]
        whole = bits[block * STEP // 8:place // 8]
        rest = int(bits[place // 8]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(self._before[plane][block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def _find(self, plane: int, bit: int, k: int) -> int:
        """The place of the k-th (from 0) such bit of a plane."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones(plane, middle)
            low, high = (middle, high) if (ones if bit else middle - ones) <= k else (low, middle)
        return low

    def token(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for plane, bits in enumerate(self.planes):
            ones, bit = self._ones(plane, place), int(bits[place // 8]) >> place % 8 & 1
            value, place = value << 1 | bit, self._zeros[plane] + ones if bit else place - ones
        return value

    def _range(self, token: int, place: int) -> tuple[int, int]:
        low, high = 0, place
        for plane in range(len(self.planes)):
            ones = self._ones(plane, low), self._ones(plane, high)
            if token >> (len(self.planes) - 1 - plane) & 1:
                low, high = self._zeros[plane] + ones[0], self._zeros[plane] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int, place: int | None = None) -> int:
        """How often an id occurs before a place, or at all."""
        low, high = self._range(token, self.length if place is None else place)
        return high - low

    def find(self, token: int, k: int = 0) -> int | None:
        """Where an id occurs for the k-th time, from 0; None if it doesn't."""
        if token >> len(self.planes) or k >= self.count(token):
            return None
        place = self._range(token, 0)[0] + k
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            place = self._find(plane, bit, place - self._zeros[plane] if bit else place)
        return place

    def tokens(self) -> np.ndarray:
        """All ids, restored from the lowest plane up."""
        ids = np.zeros(self.length, np.uint32)
        for bit, packed in enumerate(reversed(self.planes)):
            ones = np.unpackbits(packed, count=self.length, bitorder="little").astype(bool)
            above, zeros = np.empty_like(ids), self.length - int(ones.sum())
            above[np.flatnonzero(~ones)], above[np.flatnonzero(ones)] = ids[:zeros], ids[zeros:] | np.uint32(1 << bit)
            ids = above
        return ids


def _write(path: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = encoder(path), TaskContext.get().partitionId()
        planes = max(encoding.size, end_id + 1).bit_length()
        docs, ids, size, number = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids])
            data = write_shard(np.array([x for x in docs if x is not None], np.int64), lengths, np.concatenate(ids), planes)
            return pa.RecordBatch.from_pydict(
                {"part": [part], "shard": [number], "n_tokens": [int(lengths.sum())], "data": [data]},
                schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                                  ("data", pa.binary())]))

        for rows in slices(batches):
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                docs.append(doc)
                ids.append(np.append(encoding.encode(text), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield shard()
                    docs, ids, size, number = [], [], 0, number + 1
        if docs:
            yield shard()
    return run


def write_token_shards(documents: DataFrame, vocabulary: str | None = None, end_id: int = 2,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order as shards of
    about ``shard_tokens`` ids, and return the written table. Rows without a
    doc_id come last, spread by their texts; rows that share one lie side by
    side. A null text is one end id."""
    order = F.col("doc_id").asc_nulls_last()
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    ordered = documents.select("doc_id", "text").repartitionByRange(order, spread).sortWithinPartitions(order)
    return stored(ordered.mapInArrow(_write(vocabulary_file(vocabulary), end_id, shard_tokens),
                                     "part int, shard int, n_tokens long, data binary"), "token-shards")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for base, data in zip(rows.column("base").to_pylist(), rows.column("data")):
            shard = Shard(data.as_buffer().to_pybytes())
            ids, starts = shard.tokens().astype("<u4"), shard.starts
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(shard.doc_ids), pa.nulls(len(starts) - 1 - len(shard.doc_ids), pa.int64())]),
                pa.array(starts[:-1] + base), pa.array(np.diff(starts)),
                pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Each document's place and digest, from the shards alone."""
    from pyspark.sql import Window

    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that wrote
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_base"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("base")) \
        .join(parts, "part").select("part", "shard", (F.col("base") + F.col("part_base")).alias("base"))
    return shards.join(bases, ["part", "shard"]).select("base", "data").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark, folder: str) -> DataFrame:
    """All documents encoded, written as shards and read back."""
    return read_token_shards(write_token_shards(spark.read.parquet(f"{folder}/documents.parquet")))
