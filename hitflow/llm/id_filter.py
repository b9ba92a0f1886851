"""A broadcast filter of fixed size for rows whose key occurs in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have their ``key`` in the one column of ``ids``, and
    rows that surely have not, so that a join to ``ids`` need not shuffle
    texts that nobody asks for. The broadcast bitmap holds ``FILTER_BITS`` bits
    however many ids there are; where it fills up, more rows are in the first
    part."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bitmap = (ids.select(slot(ids.columns[0]).alias("_slot")).distinct()
              .groupBy(F.expr("_slot div 64").alias("_word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits")))
    marked = rows.withColumn("_slot", slot(key)).withColumn("_word", F.expr("_slot div 64")).join(
        F.broadcast(bitmap), "_word", "left")
    found = F.expr("coalesce(shiftrightunsigned(_bits, cast(_slot % 64 as int)) & 1L, 0L) = 1")
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def rows_of_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The first part of ``split_by_ids``."""
    return split_by_ids(rows, key, ids)[0]
