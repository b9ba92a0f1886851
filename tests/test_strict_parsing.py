"""Values that only look right: text after an object, times with a newline,
fractions close to the next number."""

import pytest
from pyspark.sql import functions as F

from hitflow.functions.json_payload import text_fields, whole_number, with_payload
from hitflow.functions.times import parse_event_time
from hitflow.operators.trades import trade_records

# Made-up record values.
VALUES = {
    '{"response":200}': True,
    " {response:'a'} ": True,
    "{}": True,
    '{"response":200}{"response":404}': False,
    '{"response":200}}': False,
    '{"response":200} x }': False,
    '{"response":1},{"response":2}': False,
    '{"response":1}]}{"v":[{"response":2}': False,
    '[{"response":1}]': False,
    '{"response":200}],"end":1,"v":[{"response":404}': False,
    '{"response":200}],"x":[{"response":404}': False,
    '{"response":[200]}': True,
    '{"response":1},': False,
    "5": False,
    '"{}"': False,
    "{} # comment": False,
    "null": False,
    "": False,
    None: False,
}


def test_only_one_complete_object_is_a_hit(spark):
    rows = with_payload(spark.createDataFrame([(v,) for v in VALUES], "value string"), text_fields(["response"]))
    got = rows.select("value", "is_object").collect()
    assert {v: ok for v, ok in got} == VALUES


@pytest.mark.parametrize("text, number", [
    ("200.9999999996", 200), ("-1.9", -1), (".5", 0), ("5e2", 500), ("0200", 200), ("200\n", None)])
def test_numbers_are_cut_toward_zero(spark, text, number):
    assert spark.range(1).select(whole_number(F.lit(text))).first()[0] == number


def test_event_times_match_as_a_whole_up_to_the_last_timestamp(spark):
    texts = ["2026-03-02T00:00:00Z\n", "253402300800000", "9223372036854776"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.unix_millis(parse_event_time(F.col("t")))).collect()
    assert [r[0] for r in got] == [None, 253402300800000, None]


def test_trade_times_are_utc_in_any_session_zone(spark):
    line = b"093000123N" + b"ABC".ljust(16) + b"@   " + b"000000100" + b"00000123400" + b" 00" + b"1".rjust(16) + b"CN0000"
    rows = spark.createDataFrame([("taq/2026/03/02/a", 1, bytearray(line))],
                                 "source_file string, line_no long, line binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        millis = trade_records(rows).select(F.unix_millis("trade_ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert millis == 1772443800123
