"""Packing of documents into training sequences of a fixed length.

A document's ids, with an end id, are cut into pieces only where they exceed
the sequence length. Each task packs the pieces of its own documents by
online best fit: a piece goes to the open sequence with the least room that
still holds it. Open sequences are kept by free room, with a bitset of the
rooms that occur, so the best fit is the lowest set bit at or above the
piece's length. The number of open sequences is fixed; when it is exceeded,
the fullest one closes. Pieces arrive in blocks, longest first within a
block, which leaves short ones to fill the gaps.

A null or empty text is one end id. Rows that share a doc_id, or have none,
are packed like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from alertlens.llm.tokens import encoder, vocabulary_file
from alertlens.llm.words import slices

LENGTH = 2048
OPEN_SEQUENCES = 32_768
BLOCK_PIECES = 65_536
PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


class BestFit:
    """Places pieces in sequences; each ``place`` returns (sequence, offset)."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN_SEQUENCES):
        self.length, self.most_open = length, most_open
        self.rooms, self.by_room, self.open, self.used = 0, [[] for _ in range(length + 1)], 0, 0

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.length, self.used
            self.used += 1
        left = room - size
        if left:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
        return sequence, self.length - room


def pieces(batches: Iterable[pa.RecordBatch], path: str, end_id: int, length: int) -> Iterator[tuple]:
    """(doc_id, piece, start, length, crc32) of every document."""
    encode = encoder(path).encode
    for rows in slices(batches):
        for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
            ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
            for number, at in enumerate(range(0, len(ids), length)):
                part = ids[at:at + length]
                yield doc, number, at, len(part), zlib.crc32(part.tobytes())


def _pack(path: str, end_id: int, length: int, most_open: int):
    names = [x.split()[0] for x in PACKED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(length, most_open), TaskContext.get().partitionId() << 40

        def placed(block: list[tuple]) -> pa.RecordBatch:
            block.sort(key=lambda x: -x[3])
            rows = [(*x, first + s, at) for x in block for s, at in [fit.place(x[3])]]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int32() if n == "piece" else pa.int64()) for n, x in zip(names, zip(*rows))], names)

        block = []
        for piece in pieces(batches, path, end_id, length):
            block.append(piece)
            if len(block) == BLOCK_PIECES:
                yield placed(block)
                block = []
        if block:
            yield placed(block)
    return run


def packed_sequences(documents: DataFrame, vocabulary: str | None = None, end_id: int = 0,
                     length: int = LENGTH, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Where each piece of each document lies: ``sequence_id`` and ``offset``."""
    return documents.select("doc_id", "text").mapInArrow(
        _pack(vocabulary_file(vocabulary), end_id, length, most_open), PACKED)


def document_packing(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
