"""Repairs and delays of index writes, the merged index and the hit table,
against brute force over every record."""

import os
from collections import Counter, defaultdict

import brute
import jsonref
import pytest
from pyspark.sql import functions as F

from hitflow.jobs import reports
from hitflow.plans.percentiles import exact_percentiles
from hitflow.sinks.tables import read_days, write_days
from hitflow.sources.tables import read_table


@pytest.fixture(scope="module")
def index_tables(spark, small_dir):
    rows = lambda name: {r.request_id: r for r in read_table(spark, small_dir, name).collect()}
    return rows("index_requests"), rows("index_responses")


def test_every_record_has_one_outcome(spark, small_dir, records_rows, index_tables):
    hits, (requests, responses) = brute.hits(records_rows), index_tables
    states = defaultdict(set)
    for number, r in requests.items():
        if r.doc_index == "webanalytics":
            answer = responses.get(number)
            states[r.src_partition, r.src_offset].add(
                "unanswered" if answer is None else "failed" if answer.op_result is None else "indexed")
    want = Counter()
    for key, r in brute.distinct_records(records_rows).items():
        outcome = next((o for o in ("indexed", "unanswered", "failed") if o in states[key]), "not_requested")
        want[brute.utc(r[2]).date(), outcome if key in hits else "rejected"] += 1
    got = {(r.day, r.outcome): r.records for r in reports.log_delivery_audit(spark, small_dir).collect()}
    assert got == want and len({o for _, o in got}) == 5


def test_write_latency(spark, small_dir, records_rows, index_tables):
    records, (requests, responses) = brute.distinct_records(records_rows), index_tables
    delays = defaultdict(list)
    for number, r in responses.items():
        asked = requests.get(number)
        record = asked and records.get((asked.src_partition, asked.src_offset))
        if r.op_result is not None and record:
            hour = brute.utc(r.sent_at).replace(minute=0, second=0, microsecond=0)
            delays[r.doc_index, hour].append((brute.micros(r.sent_at) - brute.micros(record[2])) // 1000)
    at = lambda values, p: sorted(values)[-(-p * len(values) // 100) - 1]
    got = {(r.doc_index, brute.utc(r.hour)): tuple(r[2:]) for r in reports.index_write_latency(spark, small_dir).collect()}
    assert got == {k: (len(v), at(v, 50), at(v, 95), at(v, 99)) for k, v in delays.items()} and got


def test_percentiles_of_one_hot_group_equal_sorting(spark):
    # Made-up values: one group spread over many ranges, one with a single value, negative values.
    rows = [("hot", (i * 7919) % 1_000_003 - 400_000) for i in range(3000)] + [("one", -5)] * 40
    rows = spark.createDataFrame(rows, "k string, v bigint")
    values = sorted(r.v for r in rows.where("k = 'hot'").collect())
    got = {r.k: tuple(r[1:]) for r in exact_percentiles(rows, ["k"], "v", (1, 50, 100)).collect()}
    assert got == {"hot": (3000, values[29], values[1499], values[-1]), "one": (40, -5, -5, -5)}


def test_a_rerun_replaces_only_its_days_and_one_day_is_read_alone(spark, tmp_path):
    path = str(tmp_path / "days")
    day = lambda n, value: spark.createDataFrame([(i, value) for i in range(5)], "o long, v string").withColumn(
        "day", F.lit(f"2026-03-0{n}").cast("date"))
    write_days(day(1, "old").union(day(2, "old")), path, "o")
    write_days(day(2, "new"), path, "o")
    assert Counter((str(r.day), r.v) for r in read_days(spark, path).collect()) == {
        ("2026-03-01", "old"): 5, ("2026-03-02", "new"): 5}
    one = read_days(spark, path, "2026-03-02", "2026-03-02")
    assert one.count() == 5 and all("day=2026-03-02" in f for f in one.inputFiles())
    assert read_days(spark, path, "2026-04-01").count() == 0
