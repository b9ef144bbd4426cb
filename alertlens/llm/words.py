"""The words of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns, whose UTF-8 bytes lie in one buffer.
Word borders, word hashes and hashes of runs of words are computed over the
whole buffer, so tasks spend no Python time on single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes that belong to words: all but space and the control characters 9 to 13.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words of letters and digits; all of non-ASCII text does.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    data: np.ndarray    # UTF-8 bytes of all texts
    text: np.ndarray    # where each text starts in data, and the end
    start: np.ndarray   # where each word starts in data
    end: np.ndarray     # where it ends
    first: np.ndarray   # the first word of each text, and the number of words

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes
    (more only if a single text does), which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # workers live on after their task


def split(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find the words of each text; a null text has none. ``lower`` turns A-Z into a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    text = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2] or b"", np.uint8)[text[0]:text[-1]]
    text = text - text[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = text[:-1][np.diff(text) > 0]
    starts[edges] |= inside[edges]
    edges = text[1:][np.diff(text) > 0] - 1
    ends[edges] |= inside[edges]
    start = np.flatnonzero(starts)
    return Words(data, text, start, np.flatnonzero(ends) + 1, np.searchsorted(start, text))


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        base = _BASE if name == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


#: Bytes beyond which a word is hashed by itself.
LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[words.data] * _power("up", n), out=sums[1:])
    found = mix((sums[words.end] - sums[words.start]) * _power("down", n + 1)[words.start])
    # Sums modulo 2^64 can be equal for long words of repeating patterns.
    for i in np.flatnonzero(words.end - words.start > LONG_WORD):
        found[i] = xxhash.xxh3_64_intdigest(words.data[words.start[i]:words.end[i]])
    return found


def runs(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive words, by the place of the first.
    Runs that cross from one text into the next are included."""
    def joined(a, b):
        return mix(a * np.uint64(0xD6E8FEB86659FD93) + b)

    if n > len(word_hashes):
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, word_hashes, 1
    while True:
        if n & width:
            size = len(word_hashes) - done - width + 1
            out = power[:size] if out is None else joined(out[:size], power[done:done + size])
            done += width
        if done == n:
            return out
        power, width = joined(power[:-width], power[width:]), 2 * width


def whole_runs(words: Words, n: int) -> np.ndarray:
    """Places of the words at which ``n`` words of the same text start."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(words.start)) + n <= ends)
