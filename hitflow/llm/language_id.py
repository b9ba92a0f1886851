"""Language identification with string kernels.

Two texts are as similar as the number of distinct byte n-grams (one to three
bytes, hashed to ``SLOTS`` slots) that both contain, normalized by the root of
their own numbers. Kernel ridge regression, one language against the rest, is
fitted on a bounded sample through Nystroem landmarks. As the kernel is a
product of presence vectors, landmarks and coefficients fold into one matrix,
and scoring is a product of that matrix with blocks of presence rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.samples import labelled_sample
from hitflow.llm.task_memory import returns_memory
from hitflow.llm.text_arrays import byte_slices

SLOTS = 1 << 16
BLOCK = 64
LONGEST = 3
SAMPLE_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-3
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def presence_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of up to ``BLOCK`` rows by ``SLOTS`` columns, 1 where the text
    has an n-gram of that slot."""
    for _, data, offsets in byte_slices(texts):
        for first in range(0, len(offsets) - 1, BLOCK):
            ends = offsets[first:first + BLOCK + 1]
            part = _FOLD[data[ends[0]:ends[-1]]]
            row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            block = np.zeros((len(ends) - 1, SLOTS), np.float32)
            code = np.zeros(len(part), np.uint32)
            for n in range(1, LONGEST + 1):
                code = part if n == 1 else (code[:-1] << np.uint32(8)) | part[n - 1:]
                own = row[:len(code)] == row[n - 1:]
                slot = ((code * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B)) >> np.uint32(16)
                block[row[:len(code)][own], slot[own]] = 1
            yield block


def fit(texts: list[np.ndarray], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Language names and the folded (slots by languages) score matrix, from
    the slots present in each text and its language."""
    names = sorted(set(languages))
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    marks = np.concatenate([np.flatnonzero(wanted[:, c] > 0)[:LANDMARKS_PER_LANGUAGE]
                            for c in range(len(names))])
    landmarks = np.zeros((len(marks), SLOTS), np.float32)
    for i, m in enumerate(marks):
        landmarks[i, texts[m]] = 1 / np.sqrt(max(1, len(texts[m])))
    across = np.stack([landmarks[:, t].sum(axis=1) / np.sqrt(max(1, len(t))) for t in texts]).astype(float)
    among = across[marks]
    left = across.T @ across + RIDGE * len(texts) * (among + 1e-6 * np.eye(len(marks)))
    weights = np.linalg.lstsq(left, across.T @ wanted, rcond=None)[0]
    return names, (landmarks.T @ weights.astype(np.float32)).astype(np.float32)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Fits on about ``SAMPLE_PER_LANGUAGE`` documents of each language in
    ``docs`` (doc_id, text, lang). Tasks extract the n-grams; the driver gets
    at most ``SLOTS`` slot numbers a text. Without labelled texts no language
    is known."""

    @returns_memory
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(r).astype(np.int32) for b in presence_blocks(batch.column(1)) for r in b]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f.tobytes() for f in found], pa.binary())], ["lang", "slots"])

    labelled = docs.where("lang is not null and text is not null")
    rows = (labelled_sample(labelled, "lang", SAMPLE_PER_LANGUAGE).orderBy(F.xxhash64("doc_id"), "doc_id")
            .select("lang", "text").mapInArrow(slots, "lang string, slots binary").collect())
    if not rows:
        return [], np.zeros((SLOTS, 0), np.float32)
    return fit([np.frombuffer(r["slots"], np.int32) for r in rows], [r["lang"] for r in rows])


def predicted_language(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """A struct (lang, score) for a text column: the best language and its
    score from 0 to 1. A text that is null or has no letter, and any text when
    no language is known, gives ``und`` and 0."""
    names, matrix = model
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return unknown

    def scored(texts: pa.Array) -> pa.Array:
        best, value = [np.zeros(0, int)], [np.zeros(0)]
        for block in presence_blocks(texts):
            out = block @ matrix / np.sqrt(np.maximum(1, block.sum(axis=1)))[:, None]
            best.append(out.argmax(axis=1))
            value.append(np.clip((out.max(axis=1) + 1) / 2, 0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(np.concatenate(best))),
             pa.array(np.concatenate(value).astype(float))], ["lang", "score"])

    @F.arrow_udf("struct<lang:string,score:double>")
    @returns_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(scored, batches)

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), score(text)).otherwise(unknown)
