"""Texts of an Arrow batch as numpy byte arrays, their words and word shingles.

Used inside Spark tasks by the operators that hash words. A word is a run of
bytes other than the six ASCII white-space characters, with A-Z lower-cased.
Documents are processed in slices of about ``SLICE_BYTES`` so that a task's
memory follows the slice (or one document, if that is longer), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def byte_slices(texts: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) for runs of whole documents of about
    ``limit`` bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[starts[row]:starts[stop]], starts[row:stop + 1] - starts[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and word offsets per document."""
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = _SOLID[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    after = np.concatenate((solid[1:], [False]))
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    stop = np.flatnonzero(solid & (~after | edge[1:])) + 1
    padded = np.zeros(size + 8, np.uint8)
    np.take(_LOWER, data, out=padded[:size])
    eight = np.ndarray((size + 1,), "<u8", padded, strides=(1,))
    left = stop - start
    hashes = left.astype(np.uint64) * _M2
    active, at = np.arange(len(start)), start
    while len(active):
        part = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[active] = mix(hashes[active] ^ part)
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's ``width``-word shingles. A
    shorter document has its whole word sequence as its one shingle; one
    without words has none."""
    hashes, ends = word_hashes(data, offsets)
    joined, partial = hashes, [hashes]
    for k in range(1, width):
        joined = mix(joined[:-1] * np.uint64(3) + hashes[k:] + np.uint64(k)) if len(joined) else joined
        partial.append(joined)
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        words = b - a
        if words >= width:
            sets.append(np.unique(joined[a:b - width + 1]))
        else:
            sets.append(partial[words - 1][a:a + 1] if words else hashes[:0])
    return sets


def small_batches(spark: SparkSession) -> None:
    """Sends texts to Python in batches of up to ``BATCH_ROWS`` rows and about
    ``BATCH_BYTES`` from now on, unless the session already uses smaller ones.
    Whole batches are held on both sides, and Spark's defaults are meant for
    narrow rows."""
    for name, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        name = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(spark.conf.get(name).rstrip("b")) <= most:
            spark.conf.set(name, str(most))
