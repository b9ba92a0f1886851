"""Byte-exact field access on fixed-width binary lines.

Offsets are zero-based byte positions. Text fields are read as UTF-8 with
invalid bytes replaced by U+FFFD; numeric fields are checked byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_bytes(line: Column, offset: int, length: int) -> Column:
    """The ``length`` bytes at zero-based ``offset`` (shorter at the end)."""
    return F.substring(line, offset + 1, length)


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def text_field(line: Column, offset: int, length: int, strip: bool = False) -> Column:
    """A text field, optionally stripped of leading and trailing spaces."""
    text = utf8_text(field_bytes(line, offset, length))
    return F.trim(text) if strip else text


def digits_or_spaces(raw: Column) -> Column:
    """True when every byte is an ASCII digit or a space."""
    return F.hex(raw).rlike(r"^(3[0-9]|20)*$")


def digits_value(raw: Column) -> Column:
    """Whole number written in ASCII digits and spaces (spaces skipped,
    blank is 0), as DECIMAL(38,0). Only valid on checked bytes."""
    digits = F.regexp_replace(raw.cast("string"), " ", "")
    return F.concat(F.lit("0"), digits).try_cast("decimal(38,0)")


def four_byte_groups(line: Column, offset: int) -> Column:
    """Array of the whole four-byte groups from ``offset`` to the end, as
    UTF-8 text; a shorter tail is ignored."""
    count = F.floor((F.octet_length(line) - F.lit(offset)) / F.lit(4)).cast("int")
    idx = F.sequence(F.lit(0), count - 1)
    groups = F.transform(idx, lambda i: utf8_text(F.substring(line, i * 4 + (offset + 1), 4)))
    return F.when(count > 0, groups).otherwise(F.array().cast("array<string>"))
