"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target divided by the source's words; these are summed
along the source in order of document size, one random offset is added, and the
document is taken once for each whole number its step crosses. Neighbours in
size are thus taken evenly, and a source's words come within about one long
document of its target. Of a few random offsets the one that comes nearest to
the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.session import materialize

OFFSETS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds ``target`` to rows (source, source_size).

    The sources in code-point order (null last) have ``weights`` in turn and
    share the sum of all sizes, but none gets over ``most`` times its size.
    With sources ordered by where they reach that limit, the common level of
    the others is the largest of the levels left after each. One row per source
    passes through one task.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(most * F.col("source_size")).over(
                  by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                                    (turn % len(weights) + 1).cast("int")))
            .withColumn("limit", most * F.col("source_size") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("target", F.least((most * F.col("source_size")).cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def planned_copies(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), weights: tuple[int, ...] = (5, 2, 1),
                   most: int = 3, seed: int = 1) -> DataFrame:
    """Rows (doc, size, source_size, target, copies), one per row of ``docs``,
    which needs doc_id, text and source; ``doc`` is a struct of the columns in
    ``keep``.

    Sources, the null one included, may be of any size: ranges of (source,
    size) are numbered in parallel and joined by a table with a row per source
    and range. No document has more than ``most`` copies. Equal runs give equal
    results; rows that are equal throughout are interchangeable. A text without
    words has size 0, and a source without words has target 0.
    """
    rows = docs.select(F.struct(*keep).alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", F.lit(seed)).alias("tie"))
    order = [F.col("source").asc_nulls_last(), "size", "tie"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()))
    part, row = F.expr("place >> 33"), F.expr("place & 8589934591")
    placed = placed.withColumn("part", part).withColumn("row", row)
    runs = materialize(placed.groupBy("source", "part").agg(
        F.count("*").alias("n"), F.min("row").alias("first"), F.sum("size").alias("words")))
    sizes = runs.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(sizes, weights, most)
    runs = runs.join(targets, runs["source"].eqNullSafe(targets["source"])).select(
        runs["source"].alias("of"), runs["part"].alias("within"), "first", "before", "source_size", "target")
    on_run = placed["source"].eqNullSafe(runs["of"]) & (placed["part"] == runs["within"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    at = F.col("before") + F.col("row") - F.col("first")
    copies = lambda offset: F.least(F.floor(rate * (at + 1) + offset) - F.floor(rate * at + offset), F.lit(most))

    drawn = [F.pmod(F.xxhash64("of", F.lit(seed + i)), F.lit(1 << 20)) / float(1 << 20) for i in range(OFFSETS)]
    missed = (placed.join(runs, on_run).groupBy("of").agg(*[
        F.abs(F.sum(copies(d) * F.col("size")) - F.first("target")).alias(f"missed{i}") for i, d in enumerate(drawn)]))
    chosen = missed.select(F.col("of").alias("source_of"), F.array_min(F.array(*[
        F.struct(F.col(f"missed{i}").alias("missed"), d.alias("offset")) for i, d in enumerate(drawn)]))["offset"].alias("offset"))
    runs = runs.join(chosen, runs["of"].eqNullSafe(chosen["source_of"]))
    return (placed.join(runs, placed["source"].eqNullSafe(runs["of"]) & (placed["part"] == runs["within"]))
            .select("doc", "size", "source_size", "target", copies(F.col("offset")).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    taken = planned_copies(docs, keep=tuple(docs.columns), **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
