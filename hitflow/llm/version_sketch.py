"""Document fingerprints that tell how much two versions have in common.

A text is cut into sentences, and the digests of all of them are put into an
invertible Bloom lookup table: each digest is XORed into one cell of each of three
rows of cells. Two versions' cells are XORed, which cancels what they share, and
peeling recovers the digests that differ: a cell that holds a single digest is
known by the check bits in it, and taking that digest out of its other cells
uncovers more. If cells are left over, a larger table is tried.

To compare two texts, each gets as many small tables as it needs, and a digest goes
to one of them by its hash. Time then follows the number of sentences. The printed
fingerprint is one table over all sentences, so it has the same size for all texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitflow.llm.spans import named

SENTENCE = r"[^.!?\n]{1,160}[.!?\n\x20]*|[.!?\n]+"
ROWS = 3
# Digests of one text for each small table, and the cells in a row of it: each
# width is tried where the one before leaves cells over.
PER_TABLE = 8
WIDTHS = (12, 48, 192)
ROUNDS = 8
CHECK_BITS = 24
SLOT_BITS = 13
DIGESTS = "array<bigint>"


def _check(key: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(key, CHECK_BITS)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def _slot(key: Column, row: int, width: int) -> Column:
    return F.shiftrightunsigned(key, CHECK_BITS + SLOT_BITS * row).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) % width + row * width


def sentence_digests(text: Column) -> Column:
    """The sorted digests of a text's distinct sentences."""
    def digest(sentence: Column) -> Column:
        return named(F.xxhash64(sentence), lambda raw: raw.bitwiseAND(F.lit(-(1 << CHECK_BITS))).bitwiseOR(_check(raw)))

    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0)), digest)))


def cells(digests: Column, width: int) -> Column:
    """The lookup table: ROWS times ``width`` XORs of digests."""
    def row(number: int) -> Column:
        keyed = F.transform(digests, lambda d: F.struct(_slot(d, number, width).alias("slot"), d.alias("key")))
        return named(keyed, lambda pairs: F.transform(
            F.sequence(F.lit(number * width), F.lit((number + 1) * width - 1)),
            lambda i: F.aggregate(pairs, F.lit(0).cast("long"), lambda x, d: F.when(
                d["slot"] == i, x.bitwiseXOR(d["key"])).otherwise(x))))

    return F.concat(*[row(number) for number in range(ROWS)])


def _apart(one: Column, two: Column) -> Column:
    return F.zip_with(one, two, lambda a, b: a.bitwiseXOR(b))


def peeled(difference: Column, width: int) -> Column:
    """The digests that are in just one of two tables, from their difference;
    null if that leaves cells over."""
    own_slot = lambda key, i: F.when(i < width, _slot(key, 0, width)).when(
        i < 2 * width, _slot(key, 1, width)).otherwise(_slot(key, 2, width))
    left_over = lambda state: F.exists(state["cells"], lambda c: c != 0)

    def peel(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c, i: (c != 0) & (
            c.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == _check(c)) & (own_slot(c, i) == i)))
        without = lambda keys: F.struct(_apart(state["cells"], cells(keys, width)).alias("cells"),
                                        F.concat(state["found"], keys).alias("found"))
        return F.when(left_over(state), named(single, without)).otherwise(state)

    start = F.struct(difference.alias("cells"), F.array().cast(DIGESTS).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda s: F.when(~left_over(s), s["found"]))


def _in_tables(digests: Column, tables: Column) -> Column:
    """The digests of each small table. They are dealt out in two steps, each
    over about the root of the number of tables."""
    def dealt(shape: Column) -> Column:
        place = lambda d: F.pmod(F.xxhash64(d), tables)
        groups = F.transform(F.sequence(F.lit(0), shape - 1), lambda i: F.filter(
            digests, lambda d: F.floor(place(d) / shape) == i))
        return F.flatten(F.transform(groups, lambda group: F.transform(
            F.sequence(F.lit(0), shape - 1), lambda j: F.filter(group, lambda d: place(d) % shape == j))))

    return named(F.ceil(F.sqrt(tables)).cast("int"), dealt)


def differing(one: Column, two: Column) -> Column:
    """The digests of sentences that are in just one of two texts, recovered from
    their tables. Should the widest table fail, the digests are compared as they are."""
    def of_table(a: Column, b: Column) -> Column:
        recovered = [peeled(_apart(cells(a, width), cells(b, width)), width) for width in WIDTHS]
        return F.coalesce(*recovered, F.concat(F.array_except(a, b), F.array_except(b, a)))

    tables = F.ceil(F.greatest(F.size(one), F.size(two), F.lit(1)) / PER_TABLE).cast("int")
    return named(tables, lambda n: F.flatten(F.zip_with(_in_tables(one, n), _in_tables(two, n), of_table)))


def fingerprint(digests: Column) -> Column:
    """One table over all digests of a text, as text."""
    return F.array_join(F.transform(cells(digests, PER_TABLE), F.hex), ",")


def likeness(one: Column, two: Column) -> Column:
    """The share of their sentences, 0 to 1, that two texts have in common; 1 if
    neither has any."""
    total = F.size(one) + F.size(two)
    return F.when(total == 0, 1.0).otherwise(1 - F.size(differing(one, two)) / total)
