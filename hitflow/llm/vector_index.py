"""Approximate nearest neighbours with one navigable small-world graph a shard.

Vectors are dealt into shards of about ``SHARD_ROWS`` by a hash of their id.
Each shard holds its distinct vectors in layers, each with a fraction of the one
below, and stores every node's neighbours in flat arrays. Candidates for
neighbours come from distances within the shard, computed a block of nodes at a
time; of these, a node keeps those that are nearer to it than to one already kept. A search walks down the layers
and widens at the lowest. Every query block meets every shard, and the shards'
nearest are merged.
"""

from __future__ import annotations

import heapq
import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.session import materialize

SHARD_ROWS = 16_000
BLOCK_NODES = 500
QUERY_BLOCK = 2000
LINKS = 16
CANDIDATES = 48
BREADTH = 96


def _distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - to).sum(axis=1))


def _kept_candidates(vectors: np.ndarray, square: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """For a block of nodes from ``start`` on: pairs (node, neighbour)."""
    stop, width = min(start + BLOCK_NODES, len(vectors)), min(CANDIDATES, len(vectors) - 1)
    apart = np.maximum(square[start:stop, None] + square - 2 * vectors[start:stop] @ vectors.T, 0).astype(np.float32)
    apart[np.arange(stop - start), np.arange(start, stop)] = np.inf
    near = np.argpartition(apart, width - 1, axis=1)[:, :width] if width else np.zeros((stop - start, 0), int)
    order = np.lexsort((near, np.take_along_axis(apart, near, axis=1)))
    near = np.take_along_axis(near, order, axis=1)
    reach = np.take_along_axis(apart, near, axis=1)
    found = vectors[near]
    between = np.maximum(square[near][:, :, None] + square[near][:, None] - 2 * found @ found.transpose(0, 2, 1), 0)
    kept = np.zeros(near.shape, bool)
    for c in range(width):
        hidden = (kept[:, :c] & (between[:, :c, c] < reach[:, c:c + 1])).any(axis=1)
        kept[:, c] = ~hidden & (kept.sum(axis=1) < LINKS)
    kept[:, :LINKS // 2] = True
    of, slot = np.nonzero(kept)
    return of + start, near[of, slot]


def _neighbours(vectors: np.ndarray) -> np.ndarray:
    """Up to 2 * ``LINKS`` neighbours of each node, -1 where there are fewer."""
    size, square = len(vectors), np.square(vectors).sum(axis=1)
    of, to = (np.concatenate(x) for x in zip(*(_kept_candidates(vectors, square, s) for s in range(0, size, BLOCK_NODES))))
    links = np.unique(np.concatenate((of * size + to, to * size + of)))
    of, to = links // size, links % size
    order = np.lexsort((np.square(vectors[of] - vectors[to]).sum(axis=1), of))
    of, to = of[order], to[order]
    place = np.arange(len(of)) - np.searchsorted(of, of)
    table = np.full((size, 2 * LINKS), -1, np.int32)
    fits = place < 2 * LINKS
    table[of[fits], place[fits]] = to[fits]
    return table


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """The graph of one shard. Equal vectors are one node with sorted ids."""
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    node, ids = np.unique(np.stack((node.ravel(), ids)), axis=1)
    first = np.searchsorted(node, np.arange(len(distinct) + 1))
    chance = np.random.default_rng(len(ids)).random(len(distinct))
    levels = np.minimum(-np.log(chance) / math.log(LINKS), 8).astype(int)
    layers = []
    for level in range(levels.max() + 1):
        nodes = np.flatnonzero(levels >= level)
        layers.append((nodes, _neighbours(distinct[nodes])))
    return {"vectors": distinct, "ids": ids, "first": first, "layers": layers}


def search_graph(graph: dict, query: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` nearest found, as (distance, id), ties to the smaller id."""
    vectors, at = graph["vectors"], None
    for level in range(len(graph["layers"]) - 1, -1, -1):
        nodes, links = graph["layers"][level]
        start = 0 if at is None else int(np.searchsorted(nodes, at))
        breadth = BREADTH if level == 0 else 1
        distance = float(_distances(vectors[nodes[start:start + 1]], query)[0])
        seen = np.zeros(len(nodes), bool)
        seen[start] = True
        open_, best = [(distance, start)], [(-distance, start)]
        while open_:
            distance, here = heapq.heappop(open_)
            if distance > -best[0][0] and len(best) >= breadth:
                break
            around = links[here]
            around = around[around >= 0]
            around = around[~seen[around]]
            seen[around] = True
            for d, n in zip(_distances(vectors[nodes[around]], query).tolist(), around.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (-d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                else:
                    continue
                heapq.heappush(open_, (d, n))
        at = int(nodes[max(best)[1]])
    found, ids = [], set()
    for d, n in sorted((-d, n) for d, n in best):
        if len(found) >= k and d > found[k - 1][0]:
            break
        # An id with several vectors counts by its nearest one.
        own = graph["ids"][graph["first"][n]:graph["first"][n + 1]][:k + len(ids)].tolist()
        found += [(d, i) for i in own if i not in ids]
        ids.update(own)
    return sorted(found)[:k]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, as doubles."""
    return vectors.where("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) "
                         "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                         ).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each
    query by Euclidean distance, ties to the smaller id.

    Both tables have vec_id and embedding. Null, zero and non-finite vectors
    take no part. A query's own id is left out, vectors meet only vectors of the
    same length, and an id that occurs with several vectors counts by its
    nearest one.
    """
    vectors = usable(vectors).withColumn("length", F.size("embedding"))
    queries = usable(queries).withColumn("length", F.size("embedding"))
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def build(rows: pa.Table) -> pa.Table:
        matrix = np.array(rows["embedding"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
        graph = build_graph(np.array(rows["vec_id"]), matrix)
        return pa.table({"length": rows["length"].slice(0, 1), "shard": rows["shard"].slice(0, 1),
                         "graph": pa.array([pickle.dumps(graph)], pa.binary())})

    def search(graphs: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if graphs.num_rows:
            graph = pickle.loads(graphs["graph"][0].as_py())
            for query_id, vector in zip(rows["vec_id"].to_pylist(), rows["embedding"].to_pylist()):
                found += [(query_id, i, d) for d, i in search_graph(graph, np.array(vector), k + 1) if i != query_id]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    graphs = materialize(
        vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        .groupBy("length", "shard").applyInArrow(build, "length int, shard int, graph binary"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every_shard)
    keys = ["length", "shard", "block"]
    found = (graphs.select("*", every_block).groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
