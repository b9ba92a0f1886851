"""Brute-force versions of the jobs, written directly from their
definitions in plain Python, for the tests to compare against."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import jsonref

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(ts):
    """Timestamps from Spark collect() are naive session-time (UTC) values."""
    if ts is None:
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def micros(ts):
    d = utc(ts) - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_micros(us):
    return EPOCH + timedelta(microseconds=us)


def distinct_records(rows):
    """rows: (src_partition, src_offset, record_ts, record_key, value)."""
    out = {}
    for r in rows:
        out[(r[0], r[1])] = r
    return out


def hits(rows):
    """Key -> dict of hit fields."""
    out = {}
    for key, r in distinct_records(rows).items():
        h = jsonref.decode_hit(r[4])
        if h is not None:
            out[key] = {"record_ts": utc(r[2]), "log_ts": h[0], "clientip": h[1],
                        "response": h[2], "agent": h[3]}
    return out


def window_start(ts, seconds=300):
    us = micros(ts)
    return from_micros(us - us % (seconds * 1_000_000))


def late_flags(rows, grace_minutes=1435, seconds=300):
    """Key -> (is_late, stream_time) for hits with a client address, by the
    per-partition offset-order rule."""
    visits = {k: h for k, h in hits(rows).items() if h["clientip"] is not None}
    by_part = defaultdict(list)
    for (p, o), h in visits.items():
        by_part[p].append((o, h))
    out = {}
    for p, items in by_part.items():
        stream = None
        for o, h in sorted(items, key=lambda x: x[0]):
            t = h["record_ts"]
            stream = t if stream is None or t > stream else stream
            end = window_start(t, seconds) + timedelta(seconds=seconds)
            out[(p, o)] = (end <= stream - timedelta(minutes=grace_minutes), stream)
    return out


def visitor_window_counts(rows, drop_late=True):
    flags = late_flags(rows)
    counts = Counter()
    for key, h in hits(rows).items():
        if h["clientip"] is None:
            continue
        if drop_late and flags[key][0]:
            continue
        ws = window_start(h["record_ts"])
        counts[(h["clientip"], ws, ws + timedelta(minutes=5))] += 1
    return counts


def running_positions(items, key_fn, order_fn):
    """Key of each item -> 1-based position within its group in order."""
    groups = defaultdict(list)
    for k, item in items.items():
        groups[key_fn(k, item)].append((order_fn(k, item), k))
    out = {}
    for g, members in groups.items():
        for i, (_, k) in enumerate(sorted(members), start=1):
            out[k] = (g, i)
    return out


def sessions(rows, gap_minutes=30):
    by_ip = defaultdict(list)
    for k, h in hits(rows).items():
        if h["clientip"] is not None:
            by_ip[h["clientip"]].append(h["record_ts"])
    out = set()
    for ip, times in by_ip.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > timedelta(minutes=gap_minutes):
                out.add((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((ip, start, prev, n))
    return out


def glob_matches(pattern, agent):
    """Whole-text glob match, both lower-cased."""
    regex = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c)
                    for c in pattern.lower())
    return re.fullmatch(regex, agent.lower(), re.DOTALL) is not None


def winner(rules, agent):
    """rules: list of dicts with rule_id, pattern, ... ; agent text or None."""
    if agent is None:
        return None
    best = None
    for r in rules:
        if glob_matches(r["pattern"], agent):
            rank = (-len(r["pattern"]), r["rule_id"])
            if best is None or rank < best[0]:
                best = (rank, r)
    return best[1] if best else None


def trade(line: bytes, source_file: str):
    """Expected typed trade, or the reject reason as a string."""
    if len(line) < 75:
        return "short"
    numbers = line[30:50]
    if any(b not in b"0123456789 " for b in numbers):
        return "bad_number"

    def text(a, b, strip):
        t = line[a:b].decode("utf-8", errors="replace")
        return t.strip(" ") if strip else t

    vol = line[30:39].replace(b" ", b"").decode() or "0"
    price = line[39:50].replace(b" ", b"").decode() or "0"
    m = re.search(r"taq/([0-9]{4})/([0-9]{2})/([0-9]{2})/", source_file)
    ts = None
    time_text = text(0, 9, False)
    if m and re.fullmatch(r"[0-9]{9}", time_text):
        try:
            ts = datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)),
                          int(time_text[0:2]), int(time_text[2:4]), int(time_text[4:6]),
                          int(time_text[6:9]) * 1000, tzinfo=UTC)
        except ValueError:
            ts = None
    receivers = [line[i:i + 4].decode("utf-8", errors="replace")
                 for i in range(75, len(line) - 3, 4)]
    return {"time_text": time_text, "exchange": text(9, 10, True),
            "symbol_root": text(10, 16, True), "symbol_suffix": text(16, 26, True),
            "sale_condition": text(26, 30, True), "volume": int(vol),
            "price": Decimal(int(price)) / Decimal(10000),
            "correction": text(51, 53, False), "sequence_number": text(53, 69, False),
            "source": text(69, 70, False), "reporting_facility": text(70, 71, False),
            "sender": text(71, 75, False), "receivers": receivers, "trade_ts": ts}
