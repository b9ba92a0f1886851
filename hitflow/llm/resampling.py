"""Importance resampling of documents towards a target collection.

Word and word-pair counts, hashed to ``SLOTS`` slots, give one generative model
of the target texts and one of all texts. A document's log weight is the
logarithm of the ratio of its probabilities under the two. Adding Gumbel noise
and taking the largest sums draws documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.text_arrays import byte_slices, mix, word_hashes
from hitflow.session import materialize

SLOTS = 10_000
BINS = 4096


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and word pairs, and the document row of each."""
    words, ends = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    same = row[1:] == row[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    slots = (np.concatenate((words, pairs)) % np.uint64(SLOTS)).astype(np.int64)
    return slots, np.concatenate((row, row[1:][same]))


def log_ratios(docs: DataFrame) -> np.ndarray:
    """log(p_target / p_all) of each slot, with one added to every count.
    ``docs``: text and the boolean ``is_target``. Counts are added up on the
    cluster; the driver gets ``SLOTS`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in byte_slices(batch.column(0)):
                slots, row = hashed_ngrams(data, offsets)
                counts[0] += np.bincount(slots, minlength=SLOTS)
                counts[1] += np.bincount(slots[target[first + row]], minlength=SLOTS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         ["slot", "n", "n_target"])

    rows = (docs.select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
            .mapInArrow(count, "slot long, n long, n_target long")
            .groupBy("slot").agg(F.sum("n"), F.sum("n_target")).collect())
    counts = np.ones((2, SLOTS))
    for slot, n, target in rows:
        counts[:, slot] += n, target
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    return share[1] - share[0]


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A text's log weight; 0 for a text without words or null."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for _, data, offsets in byte_slices(texts):
            slots, row = hashed_ngrams(data, offsets)
            sums.append(np.bincount(row, ratios[slots], minlength=len(offsets) - 1))
        return pa.array(np.concatenate(sums))

    return weigh(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by histograms that narrow in on it:
    each pass brings at most ``BINS`` counts to the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / BINS
        if low + width <= low:
            break
        bin_of = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        inside = rows.where(F.col(column).between(low, high))
        counts = {r[0]: r[1:] for r in inside.groupBy(bin_of).agg(
            F.count("*"), F.min(column), F.max(column)).collect()}
        for b in sorted(counts, reverse=True):
            n, low, high = counts[b]
            if k <= n:
                break
            k -= n
    return high


def resampled(docs: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, draw, selected) for each row of ``docs``: doc_id,
    text, is_target. The ``share`` of rows with the largest draws is selected.

    Draws follow from doc_id and ``seed``, so reruns select the same rows; rows
    that repeat a doc_id and a text are selected together, even if that goes a
    little over the share. An empty table gives an empty result.
    """
    ratios = log_ratios(docs)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = materialize(docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
                          .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    k = round(share * weighed.count())
    least = kth_largest(weighed, "draw", k) if k else float("inf")
    return weighed.withColumn("selected", F.col("draw") >= least)
