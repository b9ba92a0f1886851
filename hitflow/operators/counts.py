"""Keyed hit counts: total traffic, statuses, classes, hours, days, clients.

Every count is a grouped aggregate, so Spark combines partial counts on the
map side before the shuffle; a hot key (one constant key, one address with
a tenth of all hits) sends one partial row per task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.json_payload import status_text
from hitflow.functions.times import utc_day, utc_hour
from hitflow.operators.decode import RECORD_KEY, hits, record_flags
from hitflow.session import materialize

TOTAL_KEY = "apachelog"
SUCCESS_KEY = "Success"


def total_traffic(records: DataFrame) -> DataFrame:
    """One row ('apachelog', count of distinct records with a non-null value);
    no row when there are none. Payloads are not parsed."""
    distinct = (records.where(F.col("value").isNotNull())
                .select(*RECORD_KEY).distinct())
    return distinct.groupBy(F.lit(TOTAL_KEY).alias("key")).agg(
        F.count(F.lit(1)).alias("count"))


def response_counts(records: DataFrame) -> DataFrame:
    """Hits per status text, counting hits with a status and a payload time."""
    counted = hits(records, ["response", "log_ts"],
                   where=F.col("response").isNotNull() & F.col("log_ts").isNotNull())
    return counted.groupBy(status_text(F.col("response")).alias("response")).agg(
        F.count(F.lit(1)).alias("count"))


def success_count(records: DataFrame) -> DataFrame:
    """One row ('Success', hits with status 200); no row when zero."""
    ok = hits(records, [], where=F.col("response") == 200)
    return ok.groupBy(F.lit(SUCCESS_KEY).alias("key")).agg(F.count(F.lit(1)).alias("count"))


def status_class(response) -> "F.Column":
    """'1xx' .. '5xx' for statuses 100 to 599, else 'other'."""
    r = F.col(response) if isinstance(response, str) else response
    return F.when((r >= 100) & (r <= 599),
                  F.concat(F.floor(r / 100).cast("string"), F.lit("xx"))).otherwise(F.lit("other"))


def response_class_counts(records: DataFrame) -> DataFrame:
    """Hits per status class, hits without a status left out."""
    counted = hits(records, ["response"], where=F.col("response").isNotNull())
    return counted.groupBy(status_class("response").alias("class")).agg(
        F.count(F.lit(1)).alias("hits"))


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Per UTC hour: distinct records with a non-null value, and hits."""
    flags = record_flags(records, []).where(F.col("has_value"))
    return flags.groupBy(utc_hour(F.col("record_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_hit"), 1)).alias("hits"))


def daily_summary(records: DataFrame) -> DataFrame:
    """Per UTC day: records, hits, rejects, distinct visitors, server errors."""
    flags = record_flags(records, ["clientip", "response"])
    server_error = F.col("is_hit") & F.col("response").between(500, 599)
    return flags.groupBy(utc_day(F.col("record_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_hit"), 1)).alias("hits"),
        F.count(F.when(~F.col("is_hit"), 1)).alias("rejects"),
        F.count_distinct(F.when(F.col("is_hit"), F.col("clientip"))).alias("visitors"),
        F.count(F.when(server_error, 1)).alias("server_errors"))


def client_hits(records: DataFrame) -> DataFrame:
    """Hits per non-null client address (exact text)."""
    return (hits(records, ["clientip"], where=F.col("clientip").isNotNull())
            .groupBy("clientip").agg(F.count(F.lit(1)).alias("hits")))


def top_clients(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses with most hits, ranked 1..k (ties by address).

    ``orderBy().limit()`` runs as a per-task top-k merged on one task, so
    only ``k`` rows per task move; ranks are numbered over those ``k`` rows.
    """
    top = client_hits(records).orderBy(F.desc("hits"), F.asc("clientip")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("hits"), F.asc("clientip")))
    return top.select(rank.cast("int").alias("rank"), "clientip", "hits")


def heavy_hitter_clients(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all hits with a client address.

    Counts are exact (grouped with map-side combine) and written once; the
    total is a scalar subquery over them, evaluated once and broadcast as a
    value.
    """
    per_client = materialize(client_hits(records))
    total = per_client.agg(F.sum("hits")).scalar()
    return (per_client.where(F.col("hits") >= F.lit(share) * total)
            .select("clientip", F.col("hits").alias("est_hits")))


# Reference SQL (DuckDB) for the total count: distinct records with a value.
TOTAL_TRAFFIC_SQL = """
SELECT 'apachelog' AS key, count(*) AS count
FROM (SELECT DISTINCT src_partition, src_offset FROM weblog_records
      WHERE value IS NOT NULL) AS d
HAVING count(*) > 0
"""
