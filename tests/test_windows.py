"""Windows, the late-data rule, running counts and sessions, compared with
sequential brute-force versions. Small bucket widths force the bucketed
plans to carry values across many buckets."""

from collections import Counter
from datetime import datetime, timedelta

import brute
from pyspark.sql import functions as F

from hitflow.jobs import reports
from hitflow.operators import sessions, windows
from hitflow.sources.tables import read_table


def _records(spark, small_dir):
    return read_table(spark, small_dir, "weblog_records")


def test_visitor_window_counts_with_lateness(spark, small_dir, records_rows):
    expected = brute.visitor_window_counts(records_rows)
    for width in (1 << 16, 7):
        got = {(r.clientip, brute.utc(r.window_start), brute.utc(r.window_end)): r["count"]
               for r in windows.visitor_window_counts(_records(spark, small_dir),
                                                      bucket_width=width).collect()}
        assert got == dict(expected)
    assert sum(expected.values()) < sum(brute.visitor_window_counts(
        records_rows, drop_late=False).values())


def test_window_counts_all_and_bounds(spark, small_dir, records_rows):
    expected = brute.visitor_window_counts(records_rows, drop_late=False)
    got = {(r.clientip, brute.utc(r.window_start), brute.utc(r.window_end)): r["count"]
           for r in reports.visitor_window_counts_all(spark, small_dir).collect()}
    assert got == dict(expected)
    millis = lambda t: brute.micros(t) // 1000
    expected = {(ip, millis(start), millis(end)): n
                for (ip, start, end), n in brute.visitor_window_counts(records_rows).items()}
    got = {(r.clientip, r.window_start_ms, r.window_end_ms): r["count"]
           for r in reports.visitor_window_bounds(spark, small_dir).collect()}
    assert got == expected


def test_busy_windows_reach_the_threshold(spark, small_dir, records_rows):
    counts = brute.visitor_window_counts(records_rows)
    threshold = sorted(counts.values())[-5]
    got = {(r.clientip, brute.utc(r.window_start), brute.utc(r.window_end)): r["count"]
           for r in reports.busy_visitor_windows(spark, small_dir, threshold).collect()}
    assert got == {key: n for key, n in counts.items() if n >= threshold}


def test_late_record_report(spark, small_dir, records_rows):
    flags = brute.late_flags(records_rows)
    hits = brute.hits(records_rows)
    expected = {}
    for key, (late, stream) in flags.items():
        if late:
            t = hits[key]["record_ts"]
            expected[key] = (stream, int((stream - t).total_seconds() // 1))
    got = {(r.src_partition, r.src_offset): (brute.utc(r.stream_time), r.lag)
           for r in reports.late_record_report(spark, small_dir).collect()}
    assert got == expected and expected


def test_lateness_rule_by_hand(records_df):
    day = datetime(2026, 1, 1)
    rows = [
        (0, 0, day, None, '{"clientip":"a"}'),
        (0, 1, day + timedelta(days=1, minutes=3), None, '{"clientip":"b"}'),
        # Window [00:00, 00:05) ended 1440 min before stream time: dropped.
        (0, 2, day + timedelta(minutes=1), None, '{"clientip":"a"}'),
        # Window [00:10, 00:15) ends 1433 min before stream time: kept.
        (0, 3, day + timedelta(minutes=12), None, '{"clientip":"a"}'),
        # No address: neither counted nor moving stream time.
        (0, 4, day + timedelta(days=5), None, '{"clientip":null}'),
        (1, 0, day + timedelta(minutes=2), None, '{"clientip":"a"}'),
    ]
    got = Counter({(r.clientip, r.window_start.replace(tzinfo=None)): r["count"]
                   for r in windows.visitor_window_counts(records_df(rows)).collect()})
    assert got == Counter({("a", day): 2, ("b", day + timedelta(days=1)): 1,
                           ("a", day + timedelta(minutes=10)): 1})


def test_sessions(spark, small_dir, records_rows):
    expected = brute.sessions(records_rows)
    for buckets in (None, 2, 23):
        got = {(r.clientip, brute.utc(r.session_start), brute.utc(r.session_end), r.hits)
               for r in sessions.visitor_sessions(_records(spark, small_dir),
                                                  buckets=buckets).collect()}
        assert got == expected


def test_window_reports(spark, small_dir, records_rows):
    hits = brute.hits(records_rows)
    per_window = {}
    for h in hits.values():
        ws = brute.window_start(h["record_ts"])
        n, e = per_window.get(ws, (0, 0))
        per_window[ws] = (n + 1, e + (h["response"] is not None and 500 <= h["response"] <= 599))
    got = {brute.utc(r.window_start): (r.hits, r.server_errors, r.error_rate)
           for r in reports.error_rate_per_window(spark, small_dir).collect()}
    assert got == {k: (n, e, e / n) for k, (n, e) in per_window.items()}

    status = Counter((brute.window_start(h["record_ts"]), h["response"])
                     for h in hits.values() if h["response"] is not None)
    got = {(brute.utc(r.window_start), r.response): r.hits
           for r in reports.status_window_counts(spark, small_dir).collect()}
    assert got == dict(status)

    visitors = {}
    for h in hits.values():
        if h["clientip"] is not None:
            visitors.setdefault(brute.window_start(h["record_ts"]), []).append(h["clientip"])
    got = {brute.utc(r.window_start): (r.visitors, r.hits)
           for r in reports.distinct_visitors_per_window(spark, small_dir).collect()}
    assert got == {k: (len(set(v)), len(v)) for k, v in visitors.items()}
    approx = reports.approx_distinct_visitors_per_window(spark, small_dir).collect()
    for r in approx:
        exact, n = got[brute.utc(r.window_start)]
        assert r.hits == n
        assert abs(r.visitors_approx - exact) <= max(3, 0.15 * exact)
