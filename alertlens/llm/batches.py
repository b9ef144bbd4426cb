"""Rows that travel between tasks as compressed Arrow batches.

Jobs that compare all parts of all texts move many small values. Here each
task deals its rows to numbered buckets and sends one compressed batch per
bucket, so a shuffle moves a few large values, and the receiving task works
on whole arrays. The number of buckets follows the size of the texts, which
keeps a bucket, and so a task's memory, within the same bounds at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
BUCKETED = "bucket int, batch binary"
_OPTIONS = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=1))


def bucket_count(texts: DataFrame, column: str = "text") -> int:
    """Buckets for work on every word of ``texts``: one for each 32 MB of
    text, and no fewer than keep all shuffle partitions busy."""
    size = texts.select(F.sum(F.octet_length(column))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, size // BUCKET_BYTES)


def packed(rows: pa.RecordBatch | pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=_OPTIONS) as out:
        out.write(rows)
    return sink.getvalue().to_pybytes()


def unpacked(column: pa.ChunkedArray) -> pa.Table | None:
    """The rows of all batches in ``column``; None if it holds no batch."""
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in column]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def dealt(rows: pa.Table | pa.RecordBatch, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packed batch for each bucket that has rows; their order stays."""
    if not rows.num_rows:
        return
    order = np.argsort(bucket, kind="stable")
    if (order[1:] < order[:-1]).any():
        rows, bucket = rows.take(pa.array(order)), bucket[order]
    numbers, starts = np.unique(bucket, return_index=True)
    ends = np.append(starts[1:], len(bucket))
    for at in range(0, len(numbers), 64):
        part = slice(at, at + 64)
        yield pa.RecordBatch.from_arrays([
            pa.array(numbers[part], pa.int32()),
            pa.array([packed(rows.slice(a, b - a)) for a, b in zip(starts[part], ends[part])], pa.binary()),
        ], ["bucket", "batch"])
