"""Exact percentiles per group from counts per value.

A group may hold a large share of all rows, so it is never sorted as a whole. Its
rows are counted per value, and values are put into ranges of equal width. The
counts per range tell which range holds a percentile, and only that range is
looked into. Each step orders at most the ranges or values of one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.session import materialize

# A range holds 2^14 consecutive values: about 16 seconds in milliseconds.
RANGE_BITS = 14


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """``keys``, ``rows`` (their number) and a column ``p<percent>`` for each of
    ``percents``: the smallest value that at least so many percent of the group's
    values do not exceed. Keys and the whole-number ``value`` are never NULL."""
    keys = list(keys)
    per_value = materialize(rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
                            .withColumn("_range", F.shiftright(value, RANGE_BITS)))
    group, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_range")
    ranges = per_value.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")).select(
        *keys, "_range", F.sum("_n").over(group).alias("_rows"), F.sum("_n").over(upto).alias("_upto"), "_n")
    wanted = (ranges.select("*", F.explode(F.array(*[F.lit(p) for p in percents])).alias("_percent"))
              .where("100 * (_upto - _n) < _percent * _rows and _percent * _rows <= 100 * _upto")
              .select(*keys, "_range", "_percent", "_rows", (F.col("_upto") - F.col("_n")).alias("_below")))
    inside = Window.partitionBy(*keys, "_percent").orderBy(value)
    reached = (per_value.join(wanted, [*keys, "_range"])
               .withColumn("_reached", F.col("_below") + F.sum("_n").over(inside))
               .where("100 * _reached >= _percent * _rows"))
    return reached.groupBy(*keys, F.col("_rows").alias("rows")).agg(
        *[F.min(F.when(F.col("_percent") == p, F.col(value))).alias(f"p{p}") for p in percents])
