"""Five-minute tumbling windows on record time, and the late-data rule.

Lateness follows the stream-processing rule of the visitor job: within each
topic partition, in offset order, stream time is the largest record time
seen so far (among hits with an address); a hit is dropped when its window
ended at or before stream time minus the grace period. Stream time is a
running maximum per partition, computed in offset buckets (see
``hitflow.plans.ordered``) so no partition is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.times import (
    WINDOW_SECONDS, epoch_millis, parse_event_time, window_end, window_start,
)
from hitflow.operators.decode import hits
from hitflow.plans.ordered import running_max

# Default grace of the windowed count: one day less the window size, in
# minutes (24 * 60 - 5).
GRACE_MINUTES = 1435


def visitor_hits(records: DataFrame) -> DataFrame:
    """Distinct hits with a client address: partition, offset, time, address."""
    return hits(records, ["record_ts", "clientip"], where=F.col("clientip").isNotNull())


def with_stream_time(visits: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Add ``stream_time``: the largest record time among hits of the same
    partition at offsets up to and including the row's."""
    return running_max(visits, ["src_partition"], "src_offset", "record_ts",
                       "stream_time", bucket_width)


def flag_late(timed: DataFrame, grace_minutes: int = GRACE_MINUTES,
              window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add window bounds and ``is_late`` to hits that carry ``stream_time``."""
    grace_micros = grace_minutes * 60 * 1_000_000
    return (timed
            .withColumn("window_start", window_start(F.col("record_ts"), window_seconds))
            .withColumn("window_end", window_end(F.col("record_ts"), window_seconds))
            .withColumn("is_late",
                        F.unix_micros("window_end")
                        <= F.unix_micros("stream_time") - F.lit(grace_micros)))


def mark_late(visits: DataFrame, grace_minutes: int = GRACE_MINUTES,
              window_seconds: int = WINDOW_SECONDS, bucket_width: int = 1 << 16) -> DataFrame:
    """Hits with stream time, window bounds and an ``is_late`` flag."""
    return flag_late(with_stream_time(visits, bucket_width), grace_minutes, window_seconds)


def window_counts(visits: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Hits per (clientip, window), no lateness applied."""
    return (visits.groupBy(
        "clientip",
        window_start(F.col("record_ts"), window_seconds).alias("window_start"),
        window_end(F.col("record_ts"), window_seconds).alias("window_end"))
        .agg(F.count(F.lit(1)).alias("count")))


def visitor_window_counts(records: DataFrame, grace_minutes: int = GRACE_MINUTES,
                          window_seconds: int = WINDOW_SECONDS,
                          bucket_width: int = 1 << 16) -> DataFrame:
    """Hits per address and five-minute window, late hits dropped."""
    kept = mark_late(visitor_hits(records), grace_minutes, window_seconds, bucket_width) \
        .where(~F.col("is_late"))
    return kept.groupBy("clientip", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"))


def visitor_window_counts_all(records: DataFrame,
                              window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Hits per address and five-minute window, keeping late hits."""
    return window_counts(visitor_hits(records), window_seconds)


def visitor_window_bounds(records: DataFrame) -> DataFrame:
    """Visitor window counts with window bounds as epoch milliseconds."""
    counts = visitor_window_counts(records)
    return counts.select("clientip",
                         epoch_millis(F.col("window_start")).alias("window_start_ms"),
                         epoch_millis(F.col("window_end")).alias("window_end_ms"),
                         "count")


def busy_visitor_windows(records: DataFrame, threshold: int = 100) -> DataFrame:
    """Visitor window counts that reach ``threshold``."""
    return visitor_window_counts(records).where(F.col("count") >= threshold)


def late_record_report(records: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """Hits the visitor window count drops, with stream time and lag."""
    late = mark_late(visitor_hits(records), grace_minutes).where(F.col("is_late"))
    lag = F.floor((F.unix_micros("stream_time") - F.unix_micros("record_ts")) / F.lit(1_000_000))
    return late.select("src_partition", "src_offset", "clientip", "record_ts",
                       "window_end", "stream_time", lag.cast("bigint").alias("lag"))


def status_window_counts(records: DataFrame) -> DataFrame:
    """Hits per five-minute window and status (hits with a status)."""
    counted = hits(records, ["record_ts", "response"], where=F.col("response").isNotNull())
    return counted.groupBy(window_start(F.col("record_ts")).alias("window_start"),
                           "response").agg(F.count(F.lit(1)).alias("hits"))


def error_rate_per_window(records: DataFrame) -> DataFrame:
    """Per five-minute window: hits, server errors (5xx) and their share."""
    counted = hits(records, ["record_ts", "response"])
    per_window = counted.groupBy(window_start(F.col("record_ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("response").between(500, 599), 1)).alias("server_errors"))
    return per_window.withColumn(
        "error_rate", F.col("server_errors").cast("double") / F.col("hits").cast("double"))


def distinct_visitors_per_window(records: DataFrame) -> DataFrame:
    """Per five-minute window: distinct addresses and hits (exact)."""
    visits = visitor_hits(records)
    return visits.groupBy(window_start(F.col("record_ts")).alias("window_start")).agg(
        F.count_distinct("clientip").alias("visitors"),
        F.count(F.lit(1)).alias("hits"))


def approx_distinct_visitors_per_window(records: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per five-minute window: a HyperLogLog sketch estimate of distinct
    addresses (2^lg_k registers: about 1.6% standard error at 12, a few KB
    of mergeable state per window, exact for small counts) and the exact
    hit count."""
    visits = visitor_hits(records)
    return visits.groupBy(window_start(F.col("record_ts")).alias("window_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("clientip"), lg_k)).alias("visitors_approx"),
        F.count(F.lit(1)).alias("hits"))


def event_time_hits(records: DataFrame) -> DataFrame:
    """Distinct hits with the payload's time parsed (``event_ts``)."""
    return (hits(records, ["log_ts"])
            .withColumn("event_ts", parse_event_time(F.col("log_ts"))))


def parse_event_times(records: DataFrame) -> DataFrame:
    """Every hit with its payload time text and the parsed UTC instant."""
    return event_time_hits(records).select("src_partition", "src_offset", "log_ts", "event_ts")


def event_time_traffic(records: DataFrame) -> DataFrame:
    """Hits per five-minute window of the payload's own time."""
    timed = event_time_hits(records).where(F.col("event_ts").isNotNull())
    return timed.groupBy(window_start(F.col("event_ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits"))
