"""Keyed counts compared with brute-force counts of the smallest tables."""

from collections import Counter
import brute

from hitflow.jobs import reports


def _hits(rows):
    return brute.hits(rows)


def test_total_traffic(spark, small_dir, records_rows, records_df):
    distinct = brute.distinct_records(records_rows)
    n = sum(1 for r in distinct.values() if r[4] is not None)
    assert [tuple(r) for r in reports.total_traffic(spark, small_dir).collect()] == [
        ("apachelog", n)]
    from hitflow.operators.counts import total_traffic
    assert total_traffic(records_df([])).collect() == []


def test_response_and_success_counts(spark, small_dir, records_rows):
    hits = _hits(records_rows)
    expected = Counter(str(h["response"]) for h in hits.values()
                       if h["response"] is not None and h["log_ts"] is not None)
    got = {r.response: r["count"] for r in reports.response_counts(spark, small_dir).collect()}
    assert got == dict(expected)
    ok = sum(1 for h in hits.values() if h["response"] == 200)
    assert [tuple(r) for r in reports.success_count(spark, small_dir).collect()] == [
        ("Success", ok)]


def test_response_classes(spark, small_dir, records_rows):
    def klass(r):
        return f"{r // 100}xx" if 100 <= r <= 599 else "other"
    expected = Counter(klass(h["response"]) for h in _hits(records_rows).values()
                       if h["response"] is not None)
    got = {r["class"]: r.hits for r in reports.response_class_counts(spark, small_dir).collect()}
    assert got == dict(expected)


def test_hourly_and_daily(spark, small_dir, records_rows):
    distinct = brute.distinct_records(records_rows)
    hits = _hits(records_rows)
    hourly = {}
    for key, r in distinct.items():
        if r[4] is None:
            continue
        hour = brute.window_start(r[2], 3600)
        n, h = hourly.get(hour, (0, 0))
        hourly[hour] = (n + 1, h + (key in hits))
    got = {brute.utc(r.hour): (r.records, r.hits)
           for r in reports.hourly_traffic(spark, small_dir).collect()}
    assert got == hourly

    daily = {}
    for key, r in distinct.items():
        day = brute.utc(r[2]).date()
        d = daily.setdefault(day, {"records": 0, "hits": 0, "ips": set(), "errors": 0})
        d["records"] += 1
        if key in hits:
            h = hits[key]
            d["hits"] += 1
            if h["clientip"] is not None:
                d["ips"].add(h["clientip"])
            if h["response"] is not None and 500 <= h["response"] <= 599:
                d["errors"] += 1
    got = {r.day: (r.records, r.hits, r.rejects, r.visitors, r.server_errors)
           for r in reports.daily_summary(spark, small_dir).collect()}
    assert got == {k: (d["records"], d["hits"], d["records"] - d["hits"], len(d["ips"]),
                       d["errors"]) for k, d in daily.items()}


def test_top_clients_and_heavy_hitters(spark, small_dir, records_rows):
    per_ip = Counter(h["clientip"] for h in _hits(records_rows).values()
                     if h["clientip"] is not None)
    ranked = sorted(per_ip.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.clientip, r.hits) for r in
           reports.top_clients(spark, small_dir).orderBy("rank").collect()]
    assert got == [(i + 1, ip, n) for i, (ip, n) in enumerate(ranked)]
    total = sum(per_ip.values())
    heavy = {r.clientip: r.est_hits for r in reports.heavy_hitter_clients(spark, small_dir).collect()}
    for ip, n in per_ip.items():
        if n >= 0.01 * total:
            assert abs(heavy[ip] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert ip not in heavy


def test_visitor_reports(spark, small_dir, records_rows):
    hits = _hits(records_rows)
    first = {}
    per_day = {}
    for h in hits.values():
        if h["clientip"] is None:
            continue
        day = h["record_ts"].date()
        per_day.setdefault(day, set()).add(h["clientip"])
        first[h["clientip"]] = min(first.get(h["clientip"], day), day)
    got = {r.day: (r.visitors, r.new_visitors)
           for r in reports.new_visitors_daily(spark, small_dir).collect()}
    assert got == {d: (len(ips), sum(1 for ip in ips if first[ip] == d))
                   for d, ips in per_day.items()}
    approx = {r.day: (r.visitors_approx, r.hits)
              for r in reports.approx_daily_visitors(spark, small_dir).collect()}
    for day, ips in per_day.items():
        est, n = approx[day]
        assert abs(est - len(ips)) <= 0.03 * len(ips)
        assert n == sum(1 for h in hits.values()
                        if h["clientip"] is not None and h["record_ts"].date() == day)


def test_event_time(spark, small_dir, records_rows):
    parsed = {(r.src_partition, r.src_offset): r.event_ts
              for r in reports.parse_event_time(spark, small_dir).collect()}
    hits = _hits(records_rows)
    assert set(parsed) == set(hits)
    assert any(v is not None for v in parsed.values())
    windows = Counter(brute.window_start(v) for v in parsed.values() if v is not None)
    got = {brute.utc(r.window_start): r.hits
           for r in reports.event_time_traffic(spark, small_dir).collect()}
    assert got == dict(windows)


def test_event_time_formats(spark):
    from pyspark.sql import functions as F

    from hitflow.functions.times import parse_event_time
    cases = {
        "02/Mar/2026:00:03:56 +0000": "2026-03-02 00:03:56",
        "02/Mar/2026:05:03:56 +0500": "2026-03-02 00:03:56",
        "01/Mar/2026:19:03:56 -0500": "2026-03-02 00:03:56",
        "02/mar/2026:00:03:56 +0000": None,
        "30/Feb/2026:00:03:56 +0000": None,
        "1772416047214": "2026-03-02 01:47:27.214",
        "0": "1970-01-01 00:00:00",
        "2026-03-09T06:41:28.168Z": "2026-03-09 06:41:28.168",
        "2026-03-09T06:41:28Z": "2026-03-09 06:41:28",
        "2026-03-09T06:41:28.1234567Z": None,
        "2026-03-09T06:41:28": None,
        " 1772416047214": None,
        "-": None,
        "99999999999999999": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.ts.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
                 if r.ts is not None else None)
           for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == cases
