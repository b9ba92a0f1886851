"""Column expressions that decode the JSON payload of a log record.

A payload is a hit when the whole value is one JSON object. Field names may
be unquoted or single-quoted; a repeated name keeps its last value; an
absent field or JSON null gives NULL. Text fields keep the field's text as
sent (escapes decoded; a number becomes its JSON text).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload fields the jobs read, in the names the producers use.
HIT_FIELDS = ("timestamp", "clientip", "response", "agent")

CORRUPT_COLUMN = "_corrupt_record"

# Parser options: accept unquoted and single-quoted names, reject NaN and
# Infinity, leading zeros and comments, which are not JSON.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

_BLANK = r"^[ \t\r\n]*\z"

# A decimal number written as text: optional sign, digits with an optional
# fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _alone(value: str, wrapped: Column) -> Column:
    """Whether ``_outer``, read from ``wrapped``, holds one object and no more."""
    outer = F.col("_outer")
    unforged = ~F.col(value).contains("]") | (F.size(F.from_json(wrapped, "map<string,string>", JSON_OPTIONS)) == 2)
    return F.coalesce((F.size(outer["v"]) == 1) & (outer["end"] == 1) & outer[CORRUPT_COLUMN].isNull()
                      & F.get(outer["v"], F.lit(0)).isNotNull() & unforged, F.lit(False))


def with_payload(df: DataFrame, fields: str, value: str = "value") -> DataFrame:
    """Add ``payload``, a struct of the top-level ``fields`` (DDL) of the JSON
    object in column ``value``, and ``is_object``, true (never NULL) where the
    value is exactly one complete JSON object. ``payload`` is undefined elsewhere.

    The value is parsed as the only element of an array inside another object,
    so text after its closing brace breaks the parse or adds an element. A value
    that closes the array itself gives the outer object more members than two.
    The parse comes out of a generator, so it is never copied into the filters
    and columns that use it.
    """
    wrapped = F.concat(F.lit('{"v":['), F.col(value), F.lit('],"end":1}'))
    options = dict(JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT_COLUMN)
    outer = F.from_json(wrapped, f"v ARRAY<STRUCT<{fields}>>, end INT, {CORRUPT_COLUMN} STRING", options)
    return df.select("*", F.explode(F.array(outer)).alias("_outer")).select(
        *df.columns, _alone(value, wrapped).alias("is_object"), F.get("_outer.v", F.lit(0)).alias("payload"))


def objects_as_maps(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows of ``df`` whose value is exactly one complete JSON object, with
    ``members``, a map from each name in it to the value's text."""
    kind = "v ARRAY<MAP<STRING,STRING>>, end INT"
    wrapped = F.concat(F.lit('{"v":['), F.col(value), F.lit('],"end":1}'))
    outer = F.from_json(wrapped, f"{kind}, {CORRUPT_COLUMN} STRING",
                        dict(JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT_COLUMN))
    return df.select("*", F.explode(F.array(outer)).alias("_outer")).where(_alone(value, wrapped)).select(
        *df.columns, F.get("_outer.v", F.lit(0)).alias("members"))


def text_fields(names: Iterable[str]) -> str:
    """DDL of payload fields read as text."""
    return ", ".join(f"`{name}` STRING" for name in names)


def reject_reason(value: Column) -> Column:
    """Why a record is not a hit: 'null', 'empty' or 'malformed'."""
    return (F.when(value.isNull(), F.lit("null"))
            .when(value.rlike(_BLANK), F.lit("empty"))
            .otherwise(F.lit("malformed")))


def whole_number(text: Column) -> Column:
    """A JSON number or decimal text truncated toward zero; else NULL."""
    number = text.try_cast("bigint")
    plain = F.regexp_extract(text, r"^([+-]?[0-9]*)[.0-9]*\z", 1)
    return F.when(number.cast("string") == text, number).when(text.rlike(_DECIMAL_TEXT), F.when(
        text.rlike("[eE]"), text.try_cast("decimal(38,18)").try_cast("bigint"))
        .when(plain.rlike("[0-9]"), plain.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def status_text(response: Column) -> Column:
    """HTTP status as the status job keys it: decimal text of the number."""
    return response.cast("string")
