"""Payload decoding: hits, rejects, field filters and field profiles."""

from datetime import datetime

import brute
import jsonref
import pytest
from pyspark.sql import functions as F

from hitflow.functions.json_payload import whole_number
from hitflow.operators import decode

T0 = datetime(2026, 3, 2, 0, 0, 0)

# Made-up payloads for the test, covering each decoding rule and each way a
# record can fail to be one JSON object.
ODD_VALUES = [
    '{"timestamp":"02/Mar/2026:00:00:01 +0000","clientip":"10.0.0.1","response":200,"agent":"a"}',
    "{'timestamp':\"t\",clientip:\"10.0.0.2\",\"response\":\"0200\"}",
    '{"response":200.9,"clientip":" padded ","agent":"x\\u00e9\\"y"}',
    '{"response":"-","clientip":""}',
    '{"response":true}',
    '{"response":null,"timestamp":null}',
    '{"response":404,"response":500}',
    '{"response":[200]}',
    '{"response":"2e2"}',
    '{"response":12345678901234567890}',
    '  {"response":301}\n',
    '{"response":200} trailing',
    '[{"response":200}]',
    '200',
    'null',
    '"text"',
    '{"response":',
    '',
    '   ',
    None,
    '{"response":NaN}',
    '{"timestamp":1772416047214,"response":-1}',
    '{"a":{"timestamp":"inner"},"timestamp":"outer"}',
]


def odd_rows():
    rows = [(0, i, T0, None, v) for i, v in enumerate(ODD_VALUES)]
    # A record landed twice (identical rows) counts once.
    rows.append(rows[0])
    return rows


def test_whole_number_rules(spark):
    cases = ["200", "0200", "200.9", "-200.9", "2e2", "-", "", " 200", "1.0E7", "abc", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [200, 200, 200, -200, 200, None, None, None, 10000000, None, None]


def test_hits_and_rejects_match_reference(records_df):
    rows = odd_rows()
    records = records_df(rows)
    expected = brute.hits(rows)
    got = {(r.src_partition, r.src_offset): r for r in decode.weblog_hits(records).collect()}
    assert set(got) == set(expected)
    for key, h in expected.items():
        row = got[key]
        assert (row.log_ts, row.clientip, row.response, row.agent) == (
            h["log_ts"], h["clientip"], h["response"], h["agent"]), key
    rejects = {(r.src_partition, r.src_offset): r.reason
               for r in decode.weblog_rejects(records).collect()}
    distinct = brute.distinct_records(rows)
    assert set(rejects) | set(got) == set(distinct)
    assert not set(rejects) & set(got)
    for key, reason in rejects.items():
        assert reason == jsonref.reject_reason(distinct[key][4])


def test_specific_decodings(records_df):
    got = {r.src_offset: r for r in decode.weblog_hits(records_df(odd_rows())).collect()}
    assert got[1].clientip == "10.0.0.2" and got[1].response == 200
    assert got[2].response == 200 and got[2].clientip == " padded "
    assert got[2].agent == 'xé"y'
    assert got[3].response is None and got[3].clientip == ""
    assert got[6].response == 500
    assert got[9].response is None
    assert got[10].response == 301
    assert got[21].log_ts == "1772416047214" and got[21].response == -1
    assert got[22].log_ts == "outer"
    for bad in (11, 12, 13, 14, 15, 16, 17, 18, 19, 20):
        assert bad not in got


def test_full_table_matches_reference(spark, small_dir, records_rows):
    from hitflow.jobs import reports
    expected = brute.hits(records_rows)
    got = {(r.src_partition, r.src_offset): (r.log_ts, r.clientip, r.response, r.agent)
           for r in reports.weblog_hits(spark, small_dir).collect()}
    assert got == {k: (h["log_ts"], h["clientip"], h["response"], h["agent"])
                   for k, h in expected.items()}


def test_hits_with_field_value(records_df):
    rows = odd_rows() + [(1, 0, T0, None, '{"response":"503"}'),
                         (1, 1, T0, None, '{"response":500.0}'),
                         (1, 2, T0, None, '{"other":"500"}'),
                         (1, 3, T0, None, '{"a":{"response":1.50},"response" : 1.50}'),
                         (1, 4, T0, None, "{response:2E2,'bytes':-0}")]
    got = sorted((r.src_partition, r.src_offset)
                 for r in decode.hits_with_field_value(records_df(rows)).collect())
    assert got == [(0, 6), (1, 0)]
    for field, text, offset in (("response", "1.50", 3), ("response", "2E2", 4), ("bytes", "-0", 4),
                                ("response", "500.0", 1)):
        found = decode.hits_with_field_value(records_df(rows), field, [text]).collect()
        assert [(r.src_partition, r.src_offset) for r in found] == [(1, offset)]
    assert not decode.hits_with_field_value(records_df(rows), "response", ["1.5", "200.0"]).collect()
    by_agent = decode.hits_with_field_value(records_df(rows), "agent", ["a"]).collect()
    assert [r.src_offset for r in by_agent] == [0]


def _sides_of_first_exchange(df):
    """Operators of the plan before its first exchange, as rows pass through them, and after it."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    first = max(i for i, line in enumerate(lines) if "Exchange" in line)
    return "\n".join(lines[first + 1:]), "\n".join(lines[:first])


@pytest.mark.parametrize("report", [decode.payload_field_profile, decode.distinct_records])
def test_records_are_dealt_out_before_copies_are_dropped(records_df, report):
    # Else a task would hold all rows that it reads in memory.
    before, after = _sides_of_first_exchange(report(records_df(odd_rows())))
    assert "Aggregate" not in before and "Aggregate" in after


def test_profile_takes_the_last_value_of_a_repeated_name(records_df):
    rows = [(0, 0, T0, None, '{"b":null,"a":1,"b":2,"a":null}'), (0, 1, T0, None, '{"a":null,"a":null,"b":1}'),
            (0, 2, T0, None, '{"":null}'), (0, 3, T0, None, "{}")]
    got = {tuple(r) for r in decode.payload_field_profile(records_df(rows + rows)).collect()}
    assert got == {("a", 2, 2), ("b", 2, 0), ("", 1, 1)}


def test_payload_field_profile(records_df):
    rows = odd_rows()
    expected = {}
    for key, r in brute.distinct_records(rows).items():
        members = jsonref.parse_object(r[4])
        if members is None:
            continue
        last = {}
        for name, value in members:
            last[name] = value
        for name, value in last.items():
            hits, nulls = expected.get(name, (0, 0))
            expected[name] = (hits + 1, nulls + (value is None))
    got = {r.field: (r.hits, r.nulls)
           for r in decode.payload_field_profile(records_df(rows)).collect()}
    assert got == expected
