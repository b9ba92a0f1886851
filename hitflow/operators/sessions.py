"""Visitor sessions, the pages visited in them, and first-seen visitors.

An address may send a large share of all hits, so its hits are split into
range buckets of (address, time). Gaps, session starts and the page before are
found within a bucket; what earlier buckets of the same address hold comes from
a table with one row per bucket (``hitflow.plans.ordered.carry_in``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.times import utc_day
from hitflow.operators.decode import RECORD_KEY, hits
from hitflow.operators.pages import page_of
from hitflow.operators.windows import visitor_hits
from hitflow.plans.ordered import bucket_ends, carry_in, range_buckets, within_bucket
from hitflow.session import materialize


_ORDER = ["_t", "src_partition", "src_offset"]


def with_sessions(visits: DataFrame, gap_minutes: int = 30, buckets: int | None = None) -> DataFrame:
    """Hits with an address, a ``page`` (or NULL) and ``_t``, the record time in
    microseconds, plus ``session``, the time its session starts, and
    ``page_before``, the last page before the hit in the same session, in a
    struct that is NULL where there is none."""
    keys = ["clientip"]
    visits = materialize(range_buckets(visits, [*keys, *_ORDER], buckets))
    ends = bucket_ends(visits, keys)
    inside = within_bucket(keys, _ORDER)
    previous = F.coalesce(F.lag("_t").over(inside), F.col("_time_before"))
    new = previous.isNull() | (F.col("_t") - previous > gap_minutes * 60 * 1_000_000)
    started = materialize(carry_in(visits, ends, keys, {"_time_before": (F.max("_t"), F.max)})
                          .withColumn("_start", F.when(new, F.col("_t"))).drop("_time_before"))
    seen = F.when(F.col("page").isNotNull(), F.struct(*_ORDER, "page"))
    rows = carry_in(started, ends, keys, {"_start_before": (F.max("_start"), F.max), "_seen_before": (F.max(seen), F.max)})
    session = F.coalesce(F.max("_start").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                         F.col("_start_before"))
    last_page = F.coalesce(F.last(seen, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)),
                           F.col("_seen_before"))
    return (rows.withColumn("session", session).withColumn("_seen", last_page)
            .withColumn("page_before", F.when(F.col("_seen._t") >= F.col("session"), F.struct("_seen.page")))
            .drop("_bucket", "_start", "_start_before", "_seen_before", "_seen"))


def visitor_sessions(records: DataFrame, gap_minutes: int = 30,
                     buckets: int | None = None) -> DataFrame:
    """Sessions per address: a new session starts at the first hit and at
    every hit more than ``gap_minutes`` after the previous one."""
    visits = visitor_hits(records).select("clientip", *RECORD_KEY, F.unix_micros("record_ts").alias("_t"),
                                          F.lit(None).cast("string").alias("page"))
    return with_sessions(visits, gap_minutes, buckets).groupBy("clientip", "session").agg(
        F.max("_t").alias("last"), F.count(F.lit(1)).alias("hits")).select(
        "clientip", F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), "hits")


def page_transitions(records: DataFrame, gap_minutes: int = 30, buckets: int | None = None) -> DataFrame:
    """How often visitors go from one page to the next within a session. A NULL
    ``from_page`` counts the sessions that start at a page, a NULL ``to_page``
    those that end there. Hits without a request are skipped.

    Every visit to a page is entered once and left once. So the sessions that end
    at a page are the steps to it less the steps from it to another.
    """
    visits = hits(records, ["record_ts", "clientip", "request"], where=F.col("clientip").isNotNull()).select(
        "clientip", *RECORD_KEY, F.unix_micros("record_ts").alias("_t"), page_of(F.col("request")).alias("page"))
    steps = (with_sessions(visits, gap_minutes, buckets).where(F.col("page").isNotNull())
             .groupBy(F.col("page_before.page").alias("from_page"), F.col("page").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("transitions")))
    step = lambda source, to, number: F.struct(source.alias("from_page"), to.alias("to_page"), number.alias("transitions"))
    here, there, none = F.col("from_page"), F.col("to_page"), F.lit(None).cast("string")
    number = F.col("transitions")
    counted = F.array(step(here, there, number), step(there, none, number),
                      F.when(here.isNotNull(), step(here, none, -number)))
    return (steps.select(F.explode(F.array_compact(counted)).alias("step")).groupBy("step.from_page", "step.to_page")
            .agg(F.sum("step.transitions").alias("transitions")).where("transitions > 0"))


def new_visitors_daily(records: DataFrame) -> DataFrame:
    """Per UTC day: distinct addresses, and those seen that day for the first
    time in the whole log."""
    daily = (visitor_hits(records)
             .select("clientip", utc_day(F.col("record_ts")).alias("day")).distinct())
    # An address has at most one row per day, so the window per address is
    # small even for the busiest address.
    first = F.min("day").over(Window.partitionBy("clientip"))
    return (daily.withColumn("first_day", first)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_visitors")))


def visitor_retention(records: DataFrame) -> DataFrame:
    """Per first day of an address and number of days later: how many of that day's
    new addresses have a hit then, and their share."""
    daily = visitor_hits(records).select("clientip", utc_day(F.col("record_ts")).alias("day")).distinct()
    # An address has at most one row per day, as in new_visitors_daily.
    first = F.min("day").over(Window.partitionBy("clientip"))
    counted = (daily.withColumn("first_day", first).groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
               .agg(F.count(F.lit(1)).alias("visitors")))
    new = F.max("visitors").over(Window.partitionBy("first_day"))
    return counted.select("first_day", "days_later", "visitors", (F.col("visitors") / new).alias("share"))


def approx_daily_visitors(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per UTC day: a HyperLogLog sketch estimate of distinct addresses
    (2^lg_k registers: about 0.4% standard error at 16, so well inside 3%)
    and the exact hit count."""
    visits = hits(records, ["record_ts", "clientip"], where=F.col("clientip").isNotNull())
    return visits.groupBy(utc_day(F.col("record_ts")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("clientip"), lg_k)).alias("visitors_approx"),
        F.count(F.lit(1)).alias("hits"))
