"""Fixed-width trade files: decode, quarantine, resend detection, reports.

Layout (zero-based byte offset, length): time HHmmssSSS 0,9; exchange 9,1;
symbol root 10,6; symbol suffix 16,10; sale condition 26,4; volume 30,9;
price 39,11 with four implied decimals; stop-stock flag 50,1 (not read);
correction indicator 51,2; sequence number 53,16; source 69,1; reporting
facility 70,1; sender 71,4; then four-byte receiver ids to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.fixed_width import (
    digits_or_spaces, digits_value, field_bytes, four_byte_groups, text_field,
)
from hitflow.plans.repeats import content_digest, repeated_rows

MIN_LINE_BYTES = 75

TRADE_COLUMNS = ["source_file", "line_no", "time_text", "exchange", "symbol_root",
                 "symbol_suffix", "sale_condition", "volume", "price", "correction",
                 "sequence_number", "source", "reporting_facility", "sender", "receivers",
                 "trade_ts"]

_DATE_IN_PATH = r"taq/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def trade_date(source_file) -> "F.Column":
    """Trade date named by the file path (``taq/YYYY/MM/DD/``)."""
    path = F.col(source_file) if isinstance(source_file, str) else source_file
    text = F.concat_ws("-", *[F.regexp_extract(path, _DATE_IN_PATH, i) for i in (1, 2, 3)])
    return F.when(path.rlike(_DATE_IN_PATH), F.try_to_date(text, "yyyy-MM-dd"))


def _with_checks(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    long_enough = F.octet_length(line) >= MIN_LINE_BYTES
    numbers_ok = (digits_or_spaces(field_bytes(line, 30, 9))
                  & digits_or_spaces(field_bytes(line, 39, 11)))
    reason = (F.when(~long_enough, F.lit("short"))
              .when(~numbers_ok, F.lit("bad_number")))
    return lines.withColumn("reason", reason)


def trade_records(lines: DataFrame) -> DataFrame:
    """Typed trades for lines of at least 75 bytes whose volume and price
    bytes are digits or spaces. Prices are exact DECIMAL(11,4)."""
    return _typed_lines(lines).drop("line")


def _typed_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    valid = _with_checks(lines).where(F.col("reason").isNull())
    time_text = text_field(line, 0, 9)
    trade_ts = F.try_to_timestamp(
        F.concat(F.date_format(trade_date("source_file"), "yyyy-MM-dd"), F.lit(" "), time_text, F.lit(" +0000")),
        F.lit("yyyy-MM-dd HHmmssSSS Z"))
    price = (digits_value(field_bytes(line, 39, 11)) / F.lit(10000)).cast("decimal(11,4)")
    return valid.select(
        "source_file", "line_no", "line",
        time_text.alias("time_text"),
        text_field(line, 9, 1, strip=True).alias("exchange"),
        text_field(line, 10, 6, strip=True).alias("symbol_root"),
        text_field(line, 16, 10, strip=True).alias("symbol_suffix"),
        text_field(line, 26, 4, strip=True).alias("sale_condition"),
        digits_value(field_bytes(line, 30, 9)).cast("bigint").alias("volume"),
        price.alias("price"),
        text_field(line, 51, 2).alias("correction"),
        text_field(line, 53, 16).alias("sequence_number"),
        text_field(line, 69, 1).alias("source"),
        text_field(line, 70, 1).alias("reporting_facility"),
        text_field(line, 71, 4).alias("sender"),
        four_byte_groups(line, 75).alias("receivers"),
        trade_ts.alias("trade_ts"))


def trade_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail the layout, kept byte for byte, with the reason:
    'short' (under 75 bytes) or 'bad_number'."""
    return (_with_checks(lines).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", "line"))


def trade_resend_report(lines: DataFrame) -> DataFrame:
    """Non-empty lines repeating an earlier line of the same file byte for
    byte, with the first line number holding those bytes."""
    return repeated_rows(lines.where(F.octet_length("line") > 0), "source_file", ["line"],
                         "line_no", "first_line_no")


def unique_trades(lines: DataFrame, *columns: str) -> DataFrame:
    """Trades without resent lines: the named columns, the file, the trade
    date and the smallest line number. Equal lines of a file decode to equal
    columns, so one grouping on a digest and the columns needed drops them."""
    trades = _typed_lines(lines).select("source_file", "line_no", *columns,
                                        content_digest("line").alias("_digest"))
    return (trades.groupBy("source_file", "_digest", *columns)
            .agg(F.min("line_no").alias("line_no")).drop("_digest")
            .withColumn("trade_date", trade_date("source_file")))


def trade_volume_by_symbol(lines: DataFrame) -> DataFrame:
    """Trades and volume per trading day and symbol."""
    return (unique_trades(lines, "symbol_root", "symbol_suffix", "volume")
            .groupBy("trade_date", "symbol_root", "symbol_suffix")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum("volume").cast("bigint").alias("volume")))


def trade_vwap_by_symbol(lines: DataFrame) -> DataFrame:
    """Volume-weighted average price per trading day and symbol."""
    per = (unique_trades(lines, "symbol_root", "symbol_suffix", "volume", "price")
           .groupBy("trade_date", "symbol_root", "symbol_suffix")
           .agg(F.sum("volume").cast("bigint").alias("volume"),
                F.sum(F.col("price") * F.col("volume")).alias("_pv")))
    vwap = F.when(F.col("volume") != 0,
                  F.col("_pv").cast("double") / F.col("volume").cast("double"))
    return per.select("trade_date", "symbol_root", "symbol_suffix", "volume",
                      vwap.alias("vwap"))


def trade_minute_bars(lines: DataFrame) -> DataFrame:
    """One-minute open/high/low/close/volume bars per symbol."""
    trades = unique_trades(lines, "symbol_root", "symbol_suffix", "volume", "price",
                           "trade_ts", "sequence_number").where(F.col("trade_ts").isNotNull())
    order = F.struct("trade_ts", "sequence_number", "source_file", "line_no")
    return (trades.groupBy("symbol_root", "symbol_suffix",
                           F.date_trunc("minute", "trade_ts").alias("minute"))
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("volume").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("trades")))


def trades_by_exchange_hour(lines: DataFrame) -> DataFrame:
    """Trades and volume per trading day, hour of time_text and exchange."""
    hour_text = F.substring("time_text", 1, 2)
    hour = F.when(hour_text.rlike(r"^([01][0-9]|2[0-3])$"), hour_text.cast("int"))
    trades = (unique_trades(lines, "time_text", "exchange", "volume")
              .withColumn("hour", hour).where(F.col("hour").isNotNull()))
    return (trades.groupBy("trade_date", "hour", "exchange")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum("volume").cast("bigint").alias("volume")))


def receiver_trade_counts(lines: DataFrame) -> DataFrame:
    """Trades per (sender, receiver); a receiver repeated in one trade
    counts once."""
    pairs = unique_trades(lines, "sender", "receivers").select(
        "sender", F.explode(F.array_distinct("receivers")).alias("receiver"))
    return pairs.groupBy("sender", "receiver").agg(F.count(F.lit(1)).alias("trades"))


def corrected_trades(lines: DataFrame) -> DataFrame:
    """Trades whose correction indicator is not '00' (resent lines kept)."""
    return (trade_records(lines).where(F.col("correction") != "00")
            .select("source_file", "line_no", "symbol_root", "symbol_suffix", "correction",
                    "sequence_number", "volume", "price", "trade_ts"))


def approx_trade_price_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile price per symbol root (rank error about
    1/accuracy of the trades), with the exact trade count."""
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (unique_trades(lines, "symbol_root", "price").groupBy("symbol_root")
            .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
            .select("symbol_root", "trades",
                    F.col("_q")[0].cast("decimal(11,4)").alias("p50"),
                    F.col("_q")[1].cast("decimal(11,4)").alias("p95")))


# JSON names the trade record declares for its fields, in layout order.
EXPORT_NAMES = [
    ("referrer", "time_text"),
    ("exchange", "exchange"),
    ("symbol-root", "symbol_root"),
    ("symbol-suffix", "symbol_suffix"),
    ("sale-condition", "sale_condition"),
    ("trade-volume", "volume"),
    ("trade-price", "price"),
    ("trade-correction-indicator", "correction"),
    ("trade-sequence-number", "sequence_number"),
    ("trade-source", "source"),
    ("trade-reporting-facility", "reporting_facility"),
    ("sender", "sender"),
    ("receiver-list", "receivers"),
]


def trade_json(trades: DataFrame) -> DataFrame:
    """One JSON object per trade under the declared field names."""
    body = F.struct(*[F.col(col).alias(name) for name, col in EXPORT_NAMES])
    return trades.select("source_file", "line_no",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


# Reference SQL (DuckDB). Bytes are compared through their hex text: byte
# k (zero-based) is hex characters 2k+1 and 2k+2.

TRADE_RESEND_REPORT_SQL = """
WITH w AS (SELECT source_file, line_no,
                  min(line_no) OVER (PARTITION BY source_file, line) AS first_line_no
           FROM trade_lines WHERE octet_length(line) > 0)
SELECT source_file, line_no, first_line_no FROM w WHERE line_no > first_line_no
"""

TRADE_REJECTS_SQL = """
SELECT source_file, line_no,
       CASE WHEN octet_length(line) < 75 THEN 'short' ELSE 'bad_number' END AS reason,
       line
FROM trade_lines
WHERE octet_length(line) < 75
   OR NOT regexp_matches(substring(hex(line), 61, 40), '^(3[0-9]|20)*$')
"""
