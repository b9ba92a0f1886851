"""Positions of pattern matches in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """Sums of an int array up to and including each place. Blocks of ``BLOCK``
    numbers are added up on their own, as every step copies the sums before it."""
    def add(start: Column, block: Column) -> Column:
        sums = F.aggregate(block, F.array(start).cast("array<int>"),
                           lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))
        return F.slice(sums, 2, F.size(block))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, n: s + n))
        return F.flatten(F.zip_with(F.concat(F.array(F.lit(0)), add(F.lit(0), totals)), blocks,
                                    lambda start, block: add(start, F.coalesce(block, F.array().cast("array<int>")))))

    def blocks(numbers: Column) -> Column:
        last = F.floor(F.greatest(F.size(numbers) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(numbers, b * BLOCK + 1, BLOCK))

    return named(named(numbers, blocks), joined)


def match_spans(text: Column, pattern: Column, around: int = 0) -> Column:
    """All matches of a pattern, leftmost first and without overlaps: an array of
    (start, end, value, before, after). Positions count characters from 0, ends are
    exclusive. ``before`` and ``after`` hold up to ``around`` characters next to the
    match, as far as the neighbouring matches. A match must not be empty."""
    def placed(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        lengths = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.length(v) + F.length(g))
        return F.zip_with(
            F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("before"),
                         F.slice(gaps, 2, F.size(values)).alias("after")),
            running_sums(lengths),
            lambda m, end: F.struct((end - F.length(m["value"])).alias("start"), end.alias("end"),
                                    m["value"].alias("value"), F.right(m["before"], F.lit(around)).alias("before"),
                                    F.left(m["after"], F.lit(around)).alias("after")))

    return named(F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"),
                          F.split(text, pattern, -1).alias("gaps")), placed)
