"""Decode landed log records into hits, and set aside the records that are
not one JSON object.

A record is identified by (src_partition, src_offset). The landed table may
hold a record more than once, always as identical rows; every result counts
a record once. Deduplication runs after decoding and projection, so the
shuffle carries only the narrow columns a job needs, never whole payloads.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.functions.json_payload import (
    HIT_FIELDS, objects_as_maps, reject_reason, text_fields, whole_number, with_payload,
)

RECORD_KEY = ["src_partition", "src_offset"]

HIT_COLUMNS = ["src_partition", "src_offset", "record_ts", "log_ts", "clientip",
               "response", "agent"]


# A task that drops copies holds this share of what a task reads.
READ_SHARE = 8


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (src_partition, src_offset).

    Copies of a record are identical rows, so a plain ``distinct`` gives the
    same rows as deduplicating on the key. Rows are dealt out by record first:
    ``distinct`` alone would hold all rows that a task reads in memory, as
    hardly any of them are copies.
    """
    if records.isStreaming:
        return records.distinct()
    parts = READ_SHARE * max(1, records.rdd.getNumPartitions())
    return records.repartition(parts, *RECORD_KEY).distinct()


def decode(records: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Every landed row with its payload fields and an ``is_hit`` flag.

    ``extra`` names more payload fields, each given as text.
    """
    extra = tuple(extra)
    parsed = with_payload(records, text_fields(dict.fromkeys((*HIT_FIELDS, *extra))))
    return parsed.select(
        *records.columns, F.col("is_object").alias("is_hit"),
        F.col("payload.timestamp").alias("log_ts"), "payload.clientip",
        F.col("payload.response").alias("response_text"),
        whole_number(F.col("payload.response")).alias("response"), "payload.agent",
        *[F.col("payload").getField(name).alias(name) for name in extra])


def hits(records: DataFrame, columns: Iterable[str] = HIT_COLUMNS,
         where: Column | None = None, dedupe: bool = True) -> DataFrame:
    """Hits (records holding one JSON object) with the given columns.

    Columns beyond the decoded ones are payload fields, given as text.
    ``where`` filters hits before deduplication; as the copies of a record
    are identical this equals filtering afterwards, with a smaller shuffle.
    """
    cols = list(dict.fromkeys([*RECORD_KEY, *columns]))
    known = {*records.columns, *HIT_COLUMNS, "response_text"}
    out = decode(records, [c for c in cols if c not in known]).where(F.col("is_hit"))
    if where is not None:
        out = out.where(where)
    out = out.select(*cols)
    return out.distinct() if dedupe else out


def weblog_hits(records: DataFrame) -> DataFrame:
    """Typed hit fields for each distinct record that holds one JSON object."""
    return hits(records, HIT_COLUMNS)


def weblog_rejects(records: DataFrame) -> DataFrame:
    """Distinct records that are not one JSON object, with the reason."""
    return (decode(records).where(~F.col("is_hit"))
            .select(*RECORD_KEY, "record_ts", "value",
                    reject_reason(F.col("value")).alias("reason"))
            .distinct())


def record_flags(records: DataFrame, columns=("clientip", "response", "log_ts",
                                              "agent")) -> DataFrame:
    """One row per distinct record: record time, whether the value is non-null,
    whether it is a hit, plus the named hit fields (NULL for rejects). Only
    the named fields travel through the deduplicating shuffle."""
    return (decode(records)
            .select(*RECORD_KEY, "record_ts",
                    F.col("value").isNotNull().alias("has_value"),
                    "is_hit", *columns)
            .distinct())


def _text_as_sent(field: str) -> Column:
    """The text of a payload field. The JSON reader writes numbers anew (1.50
    becomes 1.5), so a number's text is taken from the stored value: the last
    number behind the field's name that has the value read."""
    read = F.col("payload").getField(field)
    name = re.sub(r"([^A-Za-z0-9_])", r"\\\1", field)
    sent = F.regexp_extract_all("value", F.lit(rf"(?<![\w$-]){name}[\"']?\s*:\s*(-?[0-9][0-9.eE+-]*)"), F.lit(1))
    same = F.filter(sent, lambda n: n.try_cast("double") == read.try_cast("double"))
    return F.when(read.rlike("^-?[0-9]"), F.coalesce(F.try_element_at(same, F.lit(-1)), read)).otherwise(read)


def hits_with_field_value(records: DataFrame, field: str = "response",
                          values: Iterable[str] = ("500", "503")) -> DataFrame:
    """Hits whose top-level ``field``, as text, is one of ``values``.

    The text of a JSON string is its content and of a number its JSON text;
    an absent field or JSON null never matches. Matching is exact.
    """
    parsed = with_payload(records.select(*RECORD_KEY, "record_ts", "value"), text_fields([field]))
    return (parsed.where(F.col("is_object") & _text_as_sent(field).isin(list(values)))
            .select(*RECORD_KEY, "record_ts", "value").distinct())


def _last_members(members: Column) -> Column:
    """(field, is_null) of each name in a map of members, in order of names. Of
    a repeated name, the last value counts."""
    entries = F.transform(F.map_entries(members), lambda m, at: F.struct(
        m["key"].alias("field"), at.alias("at"), m["value"].isNull().alias("is_null")))
    # As an element of an array, the sorted entries are computed once, not for each entry.
    last = F.transform(F.array(F.array_sort(entries)), lambda all_: F.filter(
        all_, lambda m, at: ~m["field"].eqNullSafe(F.get(all_, at + 1)["field"])))
    return F.transform(last[0], lambda m: F.struct(m["field"].alias("field"), m["is_null"].alias("is_null")))


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Per top-level field name: hits carrying it and hits where its last
    value is JSON null. A name repeated within one object counts once.

    Each hit's object is read as a map from name to value text (JSON null
    gives a NULL value; a repeated name stays repeated) and reduced to its
    names and null flags. Most hits have the same ones, so hits are counted
    per combination before the names are taken apart; payloads are never
    shuffled.
    """
    shapes = objects_as_maps(records.select(*RECORD_KEY, "value")).select(
        *RECORD_KEY, _last_members(F.col("members")).alias("members"))
    per_shape = distinct_records(shapes).groupBy("members").agg(F.count(F.lit(1)).alias("hits"))
    return per_shape.select("hits", F.inline("members")).groupBy("field").agg(
        F.sum("hits").alias("hits"),
        F.sum(F.when(F.col("is_null"), F.col("hits")).otherwise(0)).alias("nulls"))
