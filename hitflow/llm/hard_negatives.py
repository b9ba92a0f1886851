"""Hard negatives: for an anchor and a row like it, the rows of other labels whose
inner product with the anchor is high, but clearly lower than that row's.

Components are whole numbers, so inner products are exact. Several rows are packed
into one matrix row: their components, biased to be positive, lie in separate bit
fields of one wide integer. One multiplication for each component of an anchor then
serves all of them, and the sum holds each row's product in its own field. Where the
fields fit the 53 bits that a double keeps exactly, the products are matrix products
of doubles; otherwise Python's unbounded integers take their place.

Blocks of anchors meet all rows in chunks. A task keeps only the best rows found so
far for each anchor and passes over a whole stripe of chunks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.text_arrays import small_batches
from hitflow.llm.vectors import is_finite, whole_numbers
from hitflow.session import materialize

CHUNK_ROWS = 1 << 12
STRIPE_ROWS = 1 << 20
BLOCK_ANCHORS = 1 << 10
SLICE_ANCHORS = 64
EXACT_BITS = 53
# Components beyond this are cut, so that products fit 64 bits.
MOST = 1 << 24
ALL = np.iinfo(np.int64).max


class Fields(NamedTuple):
    """``number`` fields of ``bits`` bits each; ``bias`` makes components positive."""
    number: int
    bits: int
    bias: int


def fields_for(width: int, largest: int) -> Fields:
    """Fields that hold the product of any two vectors of ``width`` components
    between -``largest`` and ``largest``, one of them biased, and its sign."""
    bits = (2 * max(width, 1) * max(largest, 1) ** 2).bit_length() + 1
    return Fields(EXACT_BITS // bits or 4, bits, max(largest, 1))


def pack(vectors: np.ndarray, fields: Fields) -> np.ndarray:
    """One row of wide integers for every ``fields.number`` vectors."""
    kind = np.int64 if fields.number * fields.bits <= EXACT_BITS else object
    missing = -len(vectors) % fields.number
    biased = np.concatenate((vectors, np.zeros((missing, vectors.shape[1]), np.int64))).astype(kind) + fields.bias
    packed = sum(biased[field::fields.number] << field * fields.bits for field in range(fields.number))
    return packed.astype(np.float64) if kind is np.int64 else packed


def products(anchors: np.ndarray, packed: np.ndarray, fields: Fields) -> np.ndarray:
    """Inner products of all anchors with all packed vectors, exactly."""
    kind = np.int64 if packed.dtype == np.float64 else object
    wide = (anchors.astype(packed.dtype) @ packed.T).astype(kind)
    middle = 1 << fields.bits - 1
    wide += sum(middle << field * fields.bits for field in range(fields.number))
    bias = fields.bias * anchors.sum(axis=1, keepdims=True) + middle
    out = np.empty((len(anchors), packed.shape[0] * fields.number), np.int64)
    for field in range(fields.number):
        out[:, field::fields.number] = (wide >> field * fields.bits & (1 << fields.bits) - 1) - bias
    return out


def _chunks_of(width: int, scale: int, fields: Fields) -> Callable:
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                rows = batch.slice(start, CHUNK_ROWS)
                vectors = whole_numbers(rows["embedding"], width, scale, MOST)
                stored = {"id": np.array(rows["vec_id"]), "label": np.array(rows["label"]), "packed": pack(vectors, fields)}
                yield pa.RecordBatch.from_arrays(
                    [rows["vec_id"].slice(0, 1), pa.array([pickle.dumps(stored)], pa.binary())], ["first_id", "data"])
    return chunk


def _blocks_of(width: int, scale: int) -> Callable:
    """Questions of a block: one for each wanted entry of every anchor."""
    def block(rows: pa.Table) -> pa.Table:
        wanted = rows["wanted"].combine_chunks()
        anchor = np.repeat(np.arange(len(rows)), np.array(wanted.value_lengths()))
        asked = wanted.flatten()
        stored = {"id": np.array(rows["vec_id"]), "label": np.array(rows["label"]), "anchor": anchor,
                  "vectors": whole_numbers(rows["embedding"], width, scale, MOST)}
        stored |= {name: np.array(asked.field(name)) for name in ("like", "low", "high")}
        return pa.table({"block": rows["block"].slice(0, 1), "data": pa.array([pickle.dumps(stored)], pa.binary())})
    return block


class _Best:
    """The ``k`` best rows found for each question of a block, best first."""

    def __init__(self, block: dict, k: int, same_label: bool):
        self.block, self.same_label = block, same_label
        self.score = np.full((len(block["anchor"]), k), -ALL)
        self.id = np.full(self.score.shape, ALL)

    def add(self, chunk: dict, fields: Fields) -> None:
        block, size = self.block, len(chunk["id"])
        for start in range(0, len(block["id"]), SLICE_ANCHORS):
            stop = min(start + SLICE_ANCHORS, len(block["id"]))
            score = products(block["vectors"][start:stop], chunk["packed"], fields)[:, :size]
            fits = (block["label"][start:stop, None] == chunk["label"]) == self.same_label
            fits &= block["id"][start:stop, None] != chunk["id"]
            first, last = np.searchsorted(block["anchor"], (start, stop))
            of = block["anchor"][first:last] - start
            score, worst = score[of], self.score[first:last, -1:]
            better = (score > worst) | ((score == worst) & (chunk["id"] < self.id[first:last, -1:]))
            better &= fits[of] & (score >= block["low"][first:last, None]) & (score <= block["high"][first:last, None])
            question, row = np.nonzero(better)
            self._merge(first, last, question, score[question, row], chunk["id"][row])

    def _merge(self, first: int, last: int, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.id.shape[1]
        question = np.concatenate((np.repeat(np.arange(last - first), k), question))
        score = np.concatenate((self.score[first:last].ravel(), score))
        ids = np.concatenate((self.id[first:last].ravel(), ids))
        order = np.lexsort((ids, -score, question))
        place = np.arange(len(order)) - np.searchsorted(question[order], question[order])
        order = order[place < k]
        self.score[first:last], self.id[first:last] = score[order].reshape(-1, k), ids[order].reshape(-1, k)

    def found(self) -> pa.RecordBatch:
        question, place = np.nonzero(self.score > -ALL)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.block["id"][self.block["anchor"][question]]), pa.array(self.block["like"][question]),
             pa.array(self.id[question, place]), pa.array(self.score[question, place])],
            ["anchor_id", "like", "vec_id", "score"])


def _best_of(fields: Fields, k: int, same_label: bool) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, best = None, None
        for batch in batches:
            for number, is_chunk, data in zip(batch["task"], batch["is_chunk"], batch["data"]):
                if number.as_py() != task:
                    if best:
                        yield best.found()
                    task, best = number.as_py(), None
                if not is_chunk.as_py():
                    best = _Best(pickle.loads(data.as_py()), k, same_label)
                elif best:
                    best.add(pickle.loads(data.as_py()), fields)
        if best:
            yield best.found()
    return search


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, embedding and label (a whole number). An anchor's
    positives are the ``positives`` other rows of its label with the highest inner
    product. For each of them, the ``negatives`` best rows of other labels are
    returned whose product is ``least`` to ``most`` percent of the positive's. Ties
    go to the smaller vec_id. Components count as ``floor(scale * x)``.

    Rows without an id or label and rows whose vector is null or holds a null or
    non-finite component take no part. Rows that repeat a vec_id count once, with
    their smallest vector. Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    usable = lambda rows: rows.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                                     ).select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
    once = lambda rows: rows.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row")).select("vec_id", "row.*")
    vectors, anchors = usable(vectors), materialize(once(usable(anchors)))
    largest = F.max(F.array_max(F.transform("embedding", F.abs)).cast("double"))
    size, ids, width, largest = vectors.agg(F.count("vec_id"), F.count_distinct("vec_id"), F.max(F.size("embedding")),
                                            largest).first()
    width, largest = width or 0, min(MOST, math.floor((largest or 0) * scale) + 1)
    fields = fields_for(width, largest)
    chunks = materialize((vectors if ids == size else once(vectors)).mapInArrow(
        _chunks_of(width, scale, fields), "first_id long, data binary"))

    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    stripes = max(math.ceil(size / STRIPE_ROWS), math.ceil(2 * spark.sparkContext.defaultParallelism / blocks))
    stripe = F.pmod(F.xxhash64("first_id"), F.lit(stripes)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    task = (F.col("block") * stripes + F.col("stripe")).alias("task")
    chunk_tasks = chunks.select("data", stripe.alias("stripe"), every(blocks).alias("block")).select(
        task, F.lit(True).alias("is_chunk"), "data")

    def best(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows for each anchor and wanted entry, over all stripes."""
        packed = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                  .groupBy("block").applyInArrow(_blocks_of(width, scale), "block int, data binary"))
        tasks = packed.select("data", "block", every(stripes).alias("stripe")).select(
            task, F.lit(False).alias("is_chunk"), "data").union(chunk_tasks)
        found = (tasks.repartitionById(blocks * stripes, F.col("task")).sortWithinPartitions("task", "is_chunk")
                 .mapInArrow(_best_of(fields, k, same_label), "anchor_id long, like long, vec_id long, score long"))
        order = Window.partitionBy("anchor_id", "like").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    wanted = lambda like, low, high: F.struct(like.alias("like"), low.alias("low"), high.alias("high"))
    anything = F.array(wanted(F.lit(0).cast("long"), F.lit(-int(ALL)), F.lit(int(ALL))))
    near = materialize(best(anchors.withColumn("wanted", anything), positives, True)
                       .select("anchor_id", F.col("vec_id").alias("like"), F.col("score").alias("positive_score")))
    band = wanted(F.col("like"), F.expr(f"-((-{least} * positive_score - pmod(-{least} * positive_score, 100L)) div 100)"),
                  F.expr(f"({most} * positive_score - pmod({most} * positive_score, 100L)) div 100"))
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(band).alias("wanted"))
    far = best(anchors.join(bands, "vec_id"), negatives, False)
    return far.join(near, ["anchor_id", "like"]).select(
        "anchor_id", F.col("like").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
