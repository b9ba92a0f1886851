"""Removal of repeated passages by a prefix-free parse of the corpus.

A rolling hash picks trigger positions from the bytes alone, and these cut every
text into phrases. Each phrase overlaps what follows so that every string of
``length`` bytes lies in exactly one phrase, at a place that depends on the
string only. Equal phrases are stored once, with their first occurrence; a later
occurrence repeats in full. Different phrases can share a string only if they
have the same trigger, so just those are opened: the strings that start in them
are put in order, equal ones come together, and all but the first in corpus
order are repeats. That is the order of suffixes cut to ``length`` bytes, which
is all that finding repeats of that length needs.

Strings are compared by two 64-bit hashes, of the trigger and of the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.id_filter import rows_of_ids, split_by_ids
from hitflow.llm.text_arrays import byte_slices, mix
from hitflow.session import materialize

TRIGGER = 40
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class RollingHash:
    """Hashes of any strings of a byte array, from prefix sums."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.shift = powers(_FACTOR)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_INVERSE)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.shift[start])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of some documents: (document row, first start, number of
    starts, trigger hash, phrase hash). A phrase covers all strings of
    ``length`` bytes whose smallest trigger hash, leftmost if tied, is at the
    same position."""
    starts_at = np.arange(len(data) - length + 1)
    if not len(starts_at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = RollingHash(data)
    grams = np.arange(len(data) - TRIGGER + 1)
    trigger = hashes(grams, grams + TRIGGER)
    low = np.uint64((1 << 28) - 1)
    least = (trigger & ~low) | grams.astype(np.uint64)
    span, width = length - TRIGGER + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(starts_at)], least[span - width:span - width + len(starts_at)])
    row = np.searchsorted(offsets, starts_at, "right") - 1
    inside = starts_at + length <= offsets[row + 1]
    starts_at, row, anchor = starts_at[inside], row[inside], (least[inside] & low).astype(np.int64)
    if not len(starts_at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
    number = np.diff(np.append(first, len(starts_at)))
    start = starts_at[first]
    whole = hashes(start, start + number - 1 + length) + number.astype(np.uint64)
    return row[first], start - offsets[row[first]], number, trigger[anchor[first]], whole


def _first_in_run(same: np.ndarray) -> np.ndarray:
    """For rows of which ``same`` says whether each equals the one before it,
    the index of the first row of each run."""
    index = np.arange(len(same) + 1)
    return np.maximum.accumulate(np.where(np.append(True, ~same), index, 0))


def _parsed(docs: DataFrame, length: int) -> DataFrame:
    """All phrases (trigger, phrase, doc_id, key, place); ``place`` holds the
    first start and the number of starts. What repeats an earlier phrase of the
    same slice of documents gets a null phrase and a random trigger, so that the
    occurrences of a common phrase do not gather in one task."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, data, offsets in byte_slices(batch.column(2)):
                row, start, number, trigger, phrase = phrases(data, offsets, length)
                if not len(row):
                    continue
                doc_id, key = ids[first + row], keys[first + row]
                order = np.lexsort((start, key, doc_id, phrase))
                earliest = order[_first_in_run(phrase[order[1:]] == phrase[order[:-1]])]
                again = np.zeros(len(row), bool)
                again[order] = ((doc_id[order] != doc_id[earliest]) | (key[order] != key[earliest])
                                | (start[order] != start[earliest]))
                spread = mix(trigger + key.astype(np.uint64) + start.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(again, spread, trigger).view(np.int64)),
                     pa.array(phrase.view(np.int64), mask=again), pa.array(doc_id), pa.array(key),
                     pa.array(start << 8 | number)], ["trigger", "phrase", "doc_id", "key", "place"])

    return docs.mapInArrow(parse, "trigger long, phrase long, doc_id long, key long, place long")


def _opened(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the phrases in the array ``open`` of each document, with a
    trigger value that all strings of a phrase share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(2)):
                places = batch.column(3).slice(first, len(offsets) - 1)
                row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
                place = places.flatten().to_numpy()
                start, number = place >> 8, place & 255
                at, hashes = start + offsets[row], RollingHash(data)
                least = np.full(len(at), np.uint64(2**64 - 1))
                for k in range(length - TRIGGER + 1):
                    least = np.minimum(least, hashes(at + k, at + k + TRIGGER))
                content = [data[a:b].tobytes() for a, b in zip(at, at + number - 1 + length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((least >> np.uint64(28)).astype(np.int64)), batch.column(0).take(pa.array(first + row)),
                     batch.column(1).take(pa.array(first + row)), pa.array(start), pa.array(content, pa.binary())],
                    ["trigger", "doc_id", "key", "start", "content"])

    return docs.mapInArrow(cut, "trigger long, doc_id long, key long, start long, content binary")


def _repeated_strings(opened: DataFrame, length: int) -> DataFrame:
    """Places (key, place) in opened phrases where a string starts that also
    starts earlier in the corpus. Rows arrive sorted by trigger and corpus
    order; a trigger's phrases are compared together."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        trigger, doc_id, key, start = (rows.column(i).to_numpy() for i in range(4))
        content = rows.column(4).to_pylist()
        sizes = np.array([len(c) for c in content])
        number = sizes - length + 1
        begin = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(sizes)), number)
        step = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        at = begin[row] + step
        string = RollingHash(np.frombuffer(b"".join(content), np.uint8))(at, at + length)
        order = np.lexsort((np.arange(len(row)), string, trigger[row]))
        own, string = row[order], string[order]
        earliest = _first_in_run((string[1:] == string[:-1]) & (trigger[own[1:]] == trigger[own[:-1]]))
        begins = start[own] + step[order]
        again = np.zeros(len(row), bool)
        again[order] = ((doc_id[own] != doc_id[own[earliest]]) | (key[own] != key[own[earliest]])
                        | (begins != begins[earliest]))
        first = np.flatnonzero(again & np.append(True, ~again[:-1] | (row[1:] != row[:-1])))
        last = np.flatnonzero(again & np.append(~again[1:] | (row[1:] != row[:-1]), True))
        return pa.RecordBatch.from_arrays(
            [pa.array(key[row[first]]), pa.array((start[row[first]] + step[first]) << 8 | (last - first + 1))],
            ["key", "place"])

    def by_trigger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            trigger = batch.column(0).to_numpy()
            # The last trigger may go on in the next batch.
            cut = int(np.searchsorted(trigger, trigger[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != trigger[0]):
                ready = pa.Table.from_batches([*held, batch.slice(0, cut)])
                if ready.num_rows:
                    yield compare(ready.combine_chunks())
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return (opened.repartition("trigger").sortWithinPartitions("trigger", "doc_id", "key", "start")
            .mapInArrow(by_trigger, "key long, place long"))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``
    (doc_id, text): ``kept`` is the text's UTF-8 bytes without those covered by
    a string of ``length`` bytes (41 to 200) that also starts earlier: in a
    document with a smaller doc_id, or further left in the same one.

    Strings are judged on the input, may overlap, and never cross documents. A
    null text counts as empty. A null doc_id comes first, documents that share a
    doc_id are ordered by a hash of their text, and equal rows count as one
    document. The phrases that share one trigger are compared in one task.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), "key", "text")

    by_phrase = Window.partitionBy("trigger", "phrase").orderBy("doc_id", "key", "place")
    by_trigger = Window.partitionBy("trigger")
    parsed = (_parsed(ordered, length).repartition("trigger")
              .withColumn("repeat", F.col("phrase").isNull() | (F.rank().over(by_phrase) > 1))
              .withColumn("varied", F.min("phrase").over(by_trigger) != F.max("phrase").over(by_trigger))
              .where("repeat or varied"))
    events = materialize(parsed.groupBy("key").agg(
        F.collect_list(F.when(F.col("repeat"), F.col("place"))).alias("repeats"),
        F.collect_set(F.when(~F.col("repeat"), F.col("place"))).alias("open")))

    some = events.where("size(open) > 0").select("key", "open")
    opened = _opened(rows_of_ids(ordered, "key", some.select("key")).join(some, "key")
                     .select("doc_id", "key", "text", "open"), length)
    strings = _repeated_strings(opened, length).groupBy("key").agg(F.collect_set("place").alias("strings"))
    none = F.array().cast("array<long>")
    places = materialize(events.select("key", "repeats").join(strings, "key", "left")
                         .select("key", F.concat("repeats", F.coalesce("strings", none)).alias("places"))
                         .where("size(places) > 0"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                place = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                np.add.at(edges, place >> 8, 1)
                np.add.at(edges, (place >> 8) + (place & 255) - 1 + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_removed", "n_spans", "kept"])

    touched, whole = split_by_ids(docs, "key", places.select("key"))
    cut = (touched.join(places, "key", "left").select("doc_id", "text", "places")
           .mapInArrow(remove, "doc_id long, n_removed long, n_spans long, kept binary"))
    zero = F.lit(0).cast("long")
    whole = whole.select(F.col("doc_id").cast("long"), zero.alias("n_removed"), zero.alias("n_spans"),
                         F.col("text").cast("binary").alias("kept"))
    return cut.union(whole).select("doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                                   "n_removed", "n_spans", "kept")
