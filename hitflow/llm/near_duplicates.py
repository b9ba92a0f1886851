"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Each set gets minwise tokens, and several
independent trees branch the sets by a few chosen tokens each: two similar sets
follow the same path with high probability. A tree is held as a sort order of
its paths, in which every node is one run of rows; range partitions cut large
nodes, so no node has to fit in one task. Rows are compared with their
``WINDOW`` neighbours, which covers every node of up to ``WINDOW`` + 1 sets
exhaustively; in larger nodes the neighbours are those that share the longest
path. Pairs that look similar are confirmed on their full shingle sets.

The search runs twice: first each set's nearest neighbours are confirmed and
joined into components, then all similar pairs that still lie in different
components. So a large group of near copies never needs all its pairs.

Sets that share a whole path with more than ``WINDOW`` others are compared
exhaustively in the second search, except within components. Blocks of such a
node meet in cells, each a task's work, and a cell returns only confirmed links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.components import connected_components
from hitflow.llm.id_filter import rows_of_ids
from hitflow.llm.task_memory import returns_memory
from hitflow.llm.text_arrays import byte_slices, shingle_sets
from hitflow.session import materialize

TOKENS = 96
TREES = 12
DEPTH = 4
WINDOW = 24
# Four standard deviations of the estimate (96 tokens) below a similarity of 0.8.
SLACK = 0.16
# A block of a large node has about as many shingles at most.
BLOCK_SHINGLES = 200_000


def _token_factors() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_features(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, tokens) of each row; set_key is a digest
    of the whole shingle set, tokens are 4-byte minwise values."""

    @returns_memory
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _token_factors()
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                sizes = np.array([len(s) for s in sets])
                tokens = np.zeros((len(sets), TOKENS), ">u4")
                full = np.flatnonzero(sizes)
                if len(full):
                    values = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                    for t, factor in enumerate(factors):
                        tokens[full, t] = np.minimum.reduceat(values * factor, starts) >> np.uint64(32)
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.binary()), pa.array([t.tobytes() for t in tokens], pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        features, "doc_id long, n_shingles long, set_key binary, tokens binary")


def _with_paths(sets: DataFrame) -> DataFrame:
    """One row per set and tree."""
    def path(tree: int) -> Column:
        chosen = [tree * DEPTH + level for level in range(DEPTH)]
        return F.concat(F.lit(bytes([tree])), *[F.substring("tokens", 4 * c + 1, 4) for c in chosen])

    return sets.select("id", "label", "n_shingles", "marks",
                       F.explode(F.array([path(t) for t in range(TREES)])).alias("path"))


def _branches(sets: DataFrame) -> DataFrame:
    """One row per set and tree, sorted by path within range partitions."""
    rows = _with_paths(sets)
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, "path", "id").sortWithinPartitions("path", "id")


def similar_neighbours(sets: DataFrame, percent: int, nearest_only: bool) -> DataFrame:
    """Pairs (a < b) with different labels whose tokens look similar.

    ``sets``: id, label, n_shingles, tokens, marks. With ``nearest_only``, each
    row gives just its most similar neighbour before and after it.
    """
    least = (percent / 100 - SLACK) * TOKENS

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, sizes = (batch.column(i).to_numpy() for i in range(3))
            marks = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, TOKENS)
            paths = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, 1 + 4 * DEPTH)
            nodes = np.zeros((len(ids), 8), np.uint8)
            nodes[:, :5] = paths[:, :5]
            rows = [ids, labels, sizes, marks, nodes.view(np.uint64)[:, 0]]
            fresh = 0
            if kept:
                fresh = len(kept[0])
                rows = [np.concatenate(pair) for pair in zip(kept, rows)]
            ids, labels, sizes, marks, nodes = rows
            found = []
            for step in range(1, min(WINDOW, len(ids) - 1) + 1):
                later = np.arange(max(step, fresh), len(ids))
                earlier = later - step
                alike = ((nodes[later] == nodes[earlier]) & (labels[later] != labels[earlier])
                         & (100 * np.minimum(sizes[later], sizes[earlier])
                            >= percent * np.maximum(sizes[later], sizes[earlier])))
                later, earlier = later[alike], earlier[alike]
                equal = (marks[later] == marks[earlier]).sum(axis=1)
                close = equal >= least
                found.append((later[close], earlier[close], equal[close]))
            if found:
                later, earlier, equal = map(np.concatenate, zip(*found))
                if nearest_only and len(later):
                    best = []
                    for side in (later, earlier):
                        order = np.lexsort((-equal, side))
                        best.append(order[np.concatenate(([True], np.diff(side[order]) > 0))])
                    chosen = np.unique(np.concatenate(best))
                    later, earlier, equal = later[chosen], earlier[chosen], equal[chosen]
                one, two = ids[later], ids[earlier]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two)),
                     pa.array(equal.astype(np.int32))], ["a", "b", "equal"])
            kept = [r[-WINDOW:] for r in rows]

    pairs = _branches(sets).mapInArrow(compare, "a long, b long, equal int")
    return pairs.groupBy("a", "b").agg(F.max("equal").alias("equal"))


def _closest(pairs: DataFrame) -> DataFrame:
    """For each set its most similar partner with a larger id and with a
    smaller one, so the number of pairs stays below twice the number of sets."""
    def best(one: str, two: str) -> DataFrame:
        top = F.max(F.struct("equal", F.xxhash64("a", "b").alias("tie"), two))
        return pairs.groupBy(one).agg(top.alias("top")).select(one, f"top.{two}").select("a", "b")

    return materialize(best("a", "b").union(best("b", "a")).distinct())


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` % similarity."""

    @returns_memory
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sides = np.zeros(batch.num_rows, bool), []
            for text in (2, 3):
                sides.append((s for _, data, offsets in byte_slices(batch.column(text))
                              for s in shingle_sets(data, offsets, width)))
            for i, (one, two) in enumerate(zip(*sides)):
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep[i] = common and 100 * common >= percent * (len(one) + len(two) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))

    texts = rows_of_ids(docs.select("doc_id", "text"), "doc_id",
                        pairs.select(F.explode(F.array("a", "b")).alias("id")))
    side = lambda key, text: texts.select(F.col("doc_id").alias(key), F.col("text").alias(text))
    return (pairs.select("a", "b").join(side("a", "text_a"), "a").join(side("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"))


def _large_node_cells(sets: DataFrame) -> DataFrame:
    """The sets of every path that more than ``WINDOW`` + 1 sets of different
    labels share, once for each cell (path, one, two) they take part in.

    A node's most frequent label fills the first blocks and the others the rest.
    A cell is a pair of blocks that do not both have the most frequent label;
    ``first`` tells whether a row is from block ``one``. The number of blocks
    grows with the root of the node's size, so cells stay small.
    """
    rows = _with_paths(sets)
    large = materialize(rows.groupBy("path").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where((F.col("n") > WINDOW + 1) & (F.col("low") != F.col("high"))).select("path"))
    members = materialize(rows_of_ids(rows, "path", large))
    by_label = members.groupBy("path", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    nodes = by_label.groupBy("path").agg(
        F.max(F.struct("n", "size", "label")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    blocks = lambda n, size: F.ceil(F.greatest(F.sqrt(n) / 4, size / BLOCK_SHINGLES)).cast("int")
    nodes = materialize(nodes.where((F.col("n") > WINDOW + 1) & (F.col("n") > F.col("main.n"))).select(
        "path", F.col("main.label").alias("main"), blocks(F.col("main.n"), F.col("main.size")).alias("mains"),
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("others")))
    in_main, dealt = F.col("label") == F.col("main"), F.xxhash64("id", "path")
    block = F.when(in_main, F.pmod(dealt, "mains")).otherwise(F.col("mains") + F.pmod(dealt, "others")).cast("int")
    partners = F.sequence(F.when(in_main, F.col("mains")).otherwise(0), F.col("mains") + F.col("others") - 1)
    return (members.join(nodes, "path").withColumn("block", block)
            .select("path", "id", "label", "n_shingles", "marks", "block", F.explode(partners).alias("partner"))
            .select("path", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"),
                    (F.col("block") <= F.col("partner")).alias("first"), "id", "label", "n_shingles", "marks"))


def large_node_links(sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join all labels which any two similar sets
    of a large node link."""
    least = (percent / 100 - SLACK) * TOKENS

    def links(cell: pa.Table) -> pa.Table:
        ids, labels, sizes, first = (cell[c].to_numpy() for c in ("id", "label", "n_shingles", "first"))
        marks = np.frombuffer(b"".join(cell["marks"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        single = cell["one"][0] == cell["two"][0]
        left, right = np.flatnonzero(first), np.flatnonzero(first if single else ~first)
        step, found = max(1, (1 << 20) // max(1, len(right))), []
        for at in range(0, len(left), step):
            one, two = left[at:at + step, None], right[None]
            equal = np.zeros((one.size, two.size), np.uint8)
            for t in range(TOKENS):
                equal += marks[one, t] == marks[two, t]
            alike = ((equal >= least) & (labels[one] != labels[two]) & (
                100 * np.minimum(sizes[one], sizes[two]) >= percent * np.maximum(sizes[one], sizes[two])))
            i, j = np.nonzero(alike & (one < two) if single else alike)
            found.append((one[i, 0], two[0, j], equal[i, j]))
        one, two, equal = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        asked = np.unique(np.concatenate((one, two)))
        shingles = dict(zip(asked, (s for _, data, offsets in byte_slices(cell["text"].take(pa.array(asked)))
                                    for s in shingle_sets(data, offsets, width))))
        above, linked = {}, []

        def top(label: int) -> int:
            while label in above:
                label = above[label]
            return label

        for k in np.argsort(-equal.astype(np.int64), kind="stable"):
            a, b = top(labels[one[k]]), top(labels[two[k]])
            if a != b:
                x, y = shingles[one[k]], shingles[two[k]]
                common = len(np.intersect1d(x, y, assume_unique=True))
                if common and 100 * common >= percent * (len(x) + len(y) - common):
                    above[a] = b
                    linked.append(k)
        return pa.table({"a": pa.array(ids[one[linked]], pa.int64()), "b": pa.array(ids[two[linked]], pa.int64())})

    cells = materialize(_large_node_cells(sets))
    texts = rows_of_ids(docs.select("doc_id", "text"), "doc_id", cells.select("id"))
    return (cells.join(texts.withColumnRenamed("doc_id", "id"), "id")
            .groupBy("path", "one", "two").applyInArrow(links, "a long, b long"))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked by similar texts.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents
    are linked when their sets of ``width``-word shingles share at least
    ``percent`` % of their union. Returns (doc_id, n_shingles, component_id,
    kept) for each row: component_id is the smallest doc_id reachable by links,
    and kept marks that document.

    A text with fewer words is one shingle; null and blank texts have no
    shingles and no links. Rows that repeat a doc_id count as one document, so
    they share a component. A null doc_id has a null component and is kept.
    """
    features = materialize(shingle_features(docs, width))
    classes = materialize(features.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("tokens").alias("tokens")))
    marks = F.concat(*[F.substring("tokens", 4 * t + 4, 1) for t in range(TOKENS)])
    sets = classes.select("id", F.col("id").alias("label"), "n_shingles", "tokens", marks.alias("marks"))

    nearest = _closest(materialize(similar_neighbours(sets, percent, nearest_only=True)))
    links = materialize(confirmed(nearest, docs, width, percent))
    shared = features.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("set_key").alias("one"), F.max("set_key").alias("two")).where("one <> two")
    shared = (features.join(shared, "doc_id").join(classes.select("set_key", "id"), "set_key")
              .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    links = links.union(shared)
    groups = connected_components(links)

    near = nearest.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(sets.drop("label").join(groups.withColumnRenamed("node", "id"), "id", "left")
                       .withColumn("label", F.coalesce("component", "id")))
    across = (similar_neighbours(sets.join(near, "id"), percent, nearest_only=False)
              .join(nearest.select("a", "b"), ["a", "b"], "left_anti"))
    more = materialize(confirmed(materialize(across), docs, width, percent)
                       .union(large_node_links(sets, docs, width, percent)))
    if more.limit(1).count():
        groups = connected_components(links.union(more))

    named = classes.select("set_key", "id").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return features.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
