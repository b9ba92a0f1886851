"""Compact vector codes: each vector is cut into parts, and each part is named by
the nearest of a few codebook entries, found by k-means in whole numbers.

The parts of a chunk of rows are put in the order of a Hilbert curve and cut
into flat blocks. A block keeps the box around its parts and their sum. In each
round the distances from box to codebook entries rule out entries that cannot be
nearest to any part inside. Where one entry is left, the block's sum goes to it
as a whole; otherwise only the entries left are compared with the block's parts.
Chunks stay where they are, so a round sends the sums of entries and no vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitflow.llm.vectors import is_finite, longest, whole_numbers
from hitflow.session import materialize

CHUNK_ROWS = 1 << 14
BLOCK_ROWS = 32
# Components beyond this are cut, so that squared distances fit 64 bits.
MOST = 1 << 26


class Blocks(NamedTuple):
    """One part position of a chunk, in curve order: ``order`` leads back to the
    chunk's rows, block ``b`` starts at row ``b * BLOCK_ROWS``."""
    order: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers of ``points`` along a Hilbert curve through their box, by
    Skilling's transformation of coordinates; the first 63 of them count."""
    points = points[:, :63]
    size, axes = points.shape
    if not size or not axes:
        return np.arange(size)
    bits = max(1, min(10, 63 // axes))
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    cells = [c.astype(np.int64) for c in ((points - low) / span * ((1 << bits) - 1)).T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(axes):
            inverted = (cells[axis] >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (cells[0] ^ cells[axis]) & below)
            cells[0] = np.where(inverted, cells[0] ^ below, cells[0] ^ swapped)
            if axis:
                cells[axis] = cells[axis] ^ swapped
    for axis in range(1, axes):
        cells[axis] = cells[axis] ^ cells[axis - 1]
    flips = np.zeros(size, np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(size, np.int64)
    for bit in range(bits - 1, -1, -1):
        for cell in cells:
            key = key << 1 | (cell ^ flips) >> bit & 1
    return np.argsort(key, kind="stable")


def to_blocks(values: np.ndarray) -> Blocks:
    """Blocks of one part position, a row for each vector."""
    order = hilbert_order(values)
    values = values[order]
    starts = np.arange(0, len(values), BLOCK_ROWS)
    return Blocks(order.astype(np.int32), values.astype(np.int32), np.minimum.reduceat(values, starts),
                  np.maximum.reduceat(values, starts), np.add.reduceat(values, starts))


def shortlists(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Which entries may be nearest to a part of each block: those whose distance
    to the box is at most the farthest that some entry can be from any part."""
    low, high = blocks.low[:, None], blocks.high[:, None]
    nearest = np.square(np.maximum(np.maximum(low - entries, entries - high), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(low - entries), np.abs(high - entries))).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def nearest_entries(blocks: Blocks, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of every part and its squared distance, ties to
    the lower entry. Parts of blocks that list nothing get distance -1."""
    block = np.arange(len(blocks.values)) // BLOCK_ROWS
    chosen = np.zeros(len(block), np.int64)
    best = np.full(len(block), -1, np.int64)
    for number, entry in enumerate(entries):
        rows = np.flatnonzero(listed[block, number])
        distance = np.square(blocks.values[rows] - entry).sum(axis=1)
        closer = (distance < best[rows]) | (best[rows] < 0)
        chosen[rows[closer]], best[rows[closer]] = number, distance[closer]
    return chosen, best


def part_sums(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """For every entry: the sum of the parts nearest to it, then their number."""
    listed = shortlists(blocks, entries)
    single = listed.sum(axis=1) == 1
    sizes = np.minimum(BLOCK_ROWS, len(blocks.values) - np.arange(len(single)) * BLOCK_ROWS)
    chosen, distance = nearest_entries(blocks, entries, listed & ~single[:, None])
    sums = np.zeros((len(entries), blocks.values.shape[1] + 1), np.int64)
    for number in range(len(entries)):
        whole = single & listed[:, number]
        parts = blocks.values[(chosen == number) & (distance >= 0)]
        sums[number, :-1] = blocks.sums[whole].sum(axis=0) + parts.sum(axis=0, dtype=np.int64)
        sums[number, -1] = sizes[whole].sum() + len(parts)
    return sums


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins batches to tables of at least ``CHUNK_ROWS``, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _blocks_of(width: int, parts: int, scale: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_chunks(batches):
            matrix = whole_numbers(table["embedding"], width, scale, MOST)
            blocks = [tuple(to_blocks(part)) for part in np.split(matrix, parts, axis=1)]
            rows = table["row"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                 pa.array([pickle.dumps(blocks)], pa.binary())], ["rows", "blocks"])
    return pack


def _sums_of(codebooks: np.ndarray) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), np.int64)
        for batch in batches:
            for blocks in batch["blocks"]:
                for part, stored in enumerate(pickle.loads(blocks.as_py())):
                    total[part] += part_sums(Blocks(*stored), codebooks[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["place", "total"])
    return add


def _codes_of(codebooks: np.ndarray) -> Callable:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, stored in zip(batch["rows"], batch["blocks"]):
                codes = np.zeros((len(rows.values), len(codebooks)), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, blocks in enumerate(pickle.loads(stored.as_py())):
                    blocks = Blocks(*blocks)
                    chosen, distance = nearest_entries(blocks, codebooks[part], shortlists(blocks, codebooks[part]))
                    codes[blocks.order, part] = chosen
                    error[blocks.order] += distance
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    ["row", "code", "error"])
    return name


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                 scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with the columns ``code`` (a byte for each part) and ``error``
    (the squared distance to the entries, in units of 1 / ``scale``) in place of
    ``embedding``, and the codebooks: by part, entry and component.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the
    ``entries`` (at most 256) rows with the smallest vec_id. An entry moves to
    the rounded-down mean of its parts in each round and stays where it has
    none. Rows whose vector is null or holds a null or non-finite component are
    left out. Repeated rows and ids each count, null ids come last, and shorter
    vectors are filled up with zeros.
    """
    kept = vectors.where(is_finite(F.col("embedding")))
    width = -(-longest(kept) // parts) * parts
    first = kept.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries)
    start = whole_numbers(pa.array([r["embedding"] for r in first.collect()], pa.list_(pa.float64())), width, scale, MOST)
    codebooks = np.stack(np.split(start, parts, axis=1))

    row = F.struct(*[F.col(c) for c in vectors.columns if c not in ("embedding", "code", "error")]).alias("row")
    rows = kept.select(row, "embedding")
    kind = rows.schema["row"].dataType
    chunk = T.StructType().add("rows", T.ArrayType(kind)).add("blocks", T.BinaryType())
    chunks = materialize(rows.mapInArrow(_blocks_of(width, parts, scale), chunk))
    for _ in range(rounds):
        sums = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), np.int64)
        added = chunks.mapInArrow(_sums_of(codebooks), "place int, total long").groupBy("place").sum("total")
        for place, total in added.collect():
            sums.flat[place] = total
        number = sums[:, :, -1:]
        codebooks = np.where(number > 0, sums[:, :, :-1] // np.maximum(number, 1), codebooks)
    named = T.StructType().add("row", kind).add("code", T.BinaryType()).add("error", T.LongType())
    coded = chunks.mapInArrow(_codes_of(codebooks), named)
    return coded.select("row.*", "code", "error"), codebooks
