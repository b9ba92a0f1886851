"""Fixed-width trade decoding and reports against byte-level brute force."""

import json
from collections import Counter
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from hitflow.jobs import reports
from hitflow.operators import trades
from hitflow.sources.tables import read_table

FIELDS = ["time_text", "exchange", "symbol_root", "symbol_suffix", "sale_condition", "volume",
          "price", "correction", "sequence_number", "source", "reporting_facility", "sender",
          "receivers", "trade_ts"]


def _line(time=b"093000123", exch=b"N", root=b"ABC   ", suffix=b"PR        ", cond=b"@F  ",
          volume=b"000000100", price=b"00001234500", tail=b"N00" + b"0" * 15 + b"1CTAB12"):
    return time + exch + root + suffix + cond + volume + price + tail


# Made-up trade lines for the test: a normal line, blank and inner-space
# numbers, a letter in the volume, an overflowing price, receivers with a
# partial tail, a carriage return, a short line, an empty line, invalid
# UTF-8 in the suffix, a resend of line 1 and an impossible time.
ODD_LINES = [
    _line(),
    _line(volume=b"         ", price=b"      1 5  "),
    _line(volume=b"00000000A"),
    _line(price=b"99999999999", tail=b"N00" + b"0" * 15 + b"1CTAB12R001R002R0"),
    _line(tail=b"N00" + b"0" * 15 + b"1CTAB12R001R001\r"),
    _line()[:74],
    b"",
    _line(suffix=b"\xff\xfeX       "),
    _line(),
    _line(time=b"256000000", tail=b"N01" + b"0" * 15 + b"2CTAB12"),
]


@pytest.fixture
def odd_lines(spark):
    rows = [("taq/2026/03/02/trades_000.dat", i + 1, bytearray(b)) for i, b in
            enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line binary")


def _expected(rows):
    out, rejects = {}, {}
    for source, line_no, line in rows:
        t = brute.trade(bytes(line), source)
        if isinstance(t, str):
            rejects[(source, line_no)] = t
        else:
            out[(source, line_no)] = t
    return out, rejects


def _got(df):
    return {(r.source_file, r.line_no): {f: (brute.utc(r[f]) if f == "trade_ts" else r[f])
                                         for f in FIELDS} for r in df.collect()}


def test_odd_lines(odd_lines):
    rows = [tuple(r) for r in odd_lines.collect()]
    expected, rejects = _expected(rows)
    assert _got(trades.trade_records(odd_lines)) == expected
    got_rejects = {(r.source_file, r.line_no): (r.reason, bytes(r.line))
                   for r in trades.trade_rejects(odd_lines).collect()}
    assert {k: v[0] for k, v in got_rejects.items()} == rejects
    assert got_rejects[("taq/2026/03/02/trades_000.dat", 7)][1] == b""
    t = expected[("taq/2026/03/02/trades_000.dat", 4)]
    assert t["price"] == Decimal("9999999.9999") and t["receivers"] == ["R001", "R002"]
    assert expected[("taq/2026/03/02/trades_000.dat", 2)]["price"] == Decimal("0.0015")
    resends = [tuple(r) for r in trades.trade_resend_report(odd_lines).collect()]
    assert resends == [("taq/2026/03/02/trades_000.dat", 9, 1)]


def test_table_matches_reference(spark, small_dir):
    lines = read_table(spark, small_dir, "trade_lines")
    rows = [tuple(r) for r in lines.collect()]
    expected, rejects = _expected(rows)
    assert _got(trades.trade_records(lines)) == expected
    assert {(r.source_file, r.line_no): r.reason
            for r in trades.trade_rejects(lines).collect()} == rejects


def test_reports(spark, small_dir):
    lines = read_table(spark, small_dir, "trade_lines")
    rows = [tuple(r) for r in lines.collect()]
    expected, _ = _expected(rows)
    first = {}
    for source, line_no, line in sorted(rows, key=lambda r: r[1]):
        if len(line) and (source, bytes(line)) not in first:
            first[(source, bytes(line))] = line_no
    resent = {(s, n) for s, n, line in rows
              if len(line) and first[(s, bytes(line))] != n}
    kept = {k: t for k, t in expected.items() if k not in resent}

    def day(source):
        import re
        y, m, d = re.search(r"taq/(\d{4})/(\d{2})/(\d{2})/", source).groups()
        import datetime
        return datetime.date(int(y), int(m), int(d))

    volume = {}
    for (source, _), t in kept.items():
        k = (day(source), t["symbol_root"], t["symbol_suffix"])
        n, v, pv = volume.get(k, (0, 0, Decimal(0)))
        volume[k] = (n + 1, v + t["volume"], pv + t["price"] * t["volume"])
    got = {(r.trade_date, r.symbol_root, r.symbol_suffix): (r.trades, r.volume)
           for r in trades.trade_volume_by_symbol(lines).collect()}
    assert got == {k: (n, v) for k, (n, v, _) in volume.items()}
    for r in trades.trade_vwap_by_symbol(lines).collect():
        n, v, pv = volume[(r.trade_date, r.symbol_root, r.symbol_suffix)]
        if v == 0:
            assert r.vwap is None
        else:
            assert abs(r.vwap - float(pv / v)) <= 1e-9 * max(1.0, abs(float(pv / v)))

    pairs = Counter()
    for t in kept.values():
        for rcv in set(t["receivers"]):
            pairs[(t["sender"], rcv)] += 1
    got = {(r.sender, r.receiver): r.trades for r in trades.receiver_trade_counts(lines).collect()}
    assert got == dict(pairs)

    corrected = {k for k, t in expected.items() if t["correction"] != "00"}
    assert {(r.source_file, r.line_no) for r in trades.corrected_trades(lines).collect()} == \
        corrected

    bars = {}
    for (source, line_no), t in kept.items():
        if t["trade_ts"] is None:
            continue
        minute = t["trade_ts"].replace(second=0, microsecond=0)
        bars.setdefault((t["symbol_root"], t["symbol_suffix"], minute), []).append(
            ((t["trade_ts"], t["sequence_number"], source, line_no), t))
    got = {(r.symbol_root, r.symbol_suffix, brute.utc(r.minute)):
           (r.open, r.high, r.low, r.close, r.volume, r.trades)
           for r in trades.trade_minute_bars(lines).collect()}
    want = {}
    for k, items in bars.items():
        items.sort(key=lambda x: x[0])
        prices = [t["price"] for _, t in items]
        want[k] = (items[0][1]["price"], max(prices), min(prices), items[-1][1]["price"],
                   sum(t["volume"] for _, t in items), len(items))
    assert got == want

    hours = Counter()
    for (source, _), t in kept.items():
        hh = t["time_text"][:2]
        if hh.isdigit() and len(hh) == 2 and int(hh) < 24:
            hours[(day(source), int(hh), t["exchange"])] += 1
    got = {(r.trade_date, r.hour, r.exchange): r.trades
           for r in trades.trades_by_exchange_hour(lines).collect()}
    assert got == dict(hours)

    roots = {}
    for t in kept.values():
        roots.setdefault(t["symbol_root"], []).append(t["price"])
    for r in trades.approx_trade_price_quantiles(lines).collect():
        prices = sorted(roots[r.symbol_root])
        n = len(prices)
        assert r.trades == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_json_export_round_trip(odd_lines):
    records = {(r.source_file, r.line_no): r for r in trades.trade_records(odd_lines).collect()}
    exported = trades.trade_json(trades.trade_records(odd_lines)).collect()
    assert len(exported) == len(records)
    for r in exported:
        body = json.loads(r.json, parse_float=Decimal)
        t = records[(r.source_file, r.line_no)]
        assert set(body) == {name for name, _ in trades.EXPORT_NAMES}
        for name, col in trades.EXPORT_NAMES:
            assert body[name] == t[col], name
    assert F is not None
