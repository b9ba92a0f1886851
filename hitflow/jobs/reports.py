"""Batch reports over the landed tables.

Each function takes (spark, base_dir) and returns the report as a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitflow.operators import (
    agents, changelog, counts, decode, documents, index_audit, offsets, pages, sessions,
    trades, windows,
)
from hitflow.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weblog_records")


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "agent_rules")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_lines")


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visitor_docs")


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_responses")


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_commits")


# Log decoding and profiling

def weblog_hits(spark, base_dir):
    return decode.weblog_hits(_records(spark, base_dir))


def payload_field_profile(spark, base_dir):
    return decode.payload_field_profile(_records(spark, base_dir))


def hits_with_field_value(spark, base_dir, field="response", values=("500", "503")):
    return decode.hits_with_field_value(_records(spark, base_dir), field, values)


def parse_event_time(spark, base_dir):
    return windows.parse_event_times(_records(spark, base_dir))


# Counts

def total_traffic(spark, base_dir):
    return counts.total_traffic(_records(spark, base_dir))


def response_counts(spark, base_dir):
    return counts.response_counts(_records(spark, base_dir))


def success_count(spark, base_dir):
    return counts.success_count(_records(spark, base_dir))


def response_class_counts(spark, base_dir):
    return counts.response_class_counts(_records(spark, base_dir))


def hourly_traffic(spark, base_dir):
    return counts.hourly_traffic(_records(spark, base_dir))


def daily_summary(spark, base_dir):
    return counts.daily_summary(_records(spark, base_dir))


def top_clients(spark, base_dir, k=100):
    return counts.top_clients(_records(spark, base_dir), k)


def heavy_hitter_clients(spark, base_dir, share=0.01):
    return counts.heavy_hitter_clients(_records(spark, base_dir), share)


# Windows and lateness

def visitor_window_counts(spark, base_dir):
    return windows.visitor_window_counts(_records(spark, base_dir))


def visitor_window_counts_all(spark, base_dir):
    return windows.visitor_window_counts_all(_records(spark, base_dir))


def visitor_window_bounds(spark, base_dir):
    return windows.visitor_window_bounds(_records(spark, base_dir))


def busy_visitor_windows(spark, base_dir, threshold=100):
    return windows.busy_visitor_windows(_records(spark, base_dir), threshold)


def late_record_report(spark, base_dir):
    return windows.late_record_report(_records(spark, base_dir))


def status_window_counts(spark, base_dir):
    return windows.status_window_counts(_records(spark, base_dir))


def error_rate_per_window(spark, base_dir):
    return windows.error_rate_per_window(_records(spark, base_dir))


def distinct_visitors_per_window(spark, base_dir):
    return windows.distinct_visitors_per_window(_records(spark, base_dir))


def approx_distinct_visitors_per_window(spark, base_dir):
    return windows.approx_distinct_visitors_per_window(_records(spark, base_dir))


def event_time_traffic(spark, base_dir):
    return windows.event_time_traffic(_records(spark, base_dir))


# Running counts

def total_traffic_changelog(spark, base_dir):
    return changelog.total_traffic_changelog(_records(spark, base_dir))


def response_count_changelog(spark, base_dir):
    return changelog.response_count_changelog(_records(spark, base_dir))


def visitor_window_changelog(spark, base_dir):
    return changelog.visitor_window_changelog(_records(spark, base_dir))


# Visitors

def visitor_sessions(spark, base_dir, gap_minutes=30):
    return sessions.visitor_sessions(_records(spark, base_dir), gap_minutes)


def new_visitors_daily(spark, base_dir):
    return sessions.new_visitors_daily(_records(spark, base_dir))


def approx_daily_visitors(spark, base_dir):
    return sessions.approx_daily_visitors(_records(spark, base_dir))


# User agents

def classify_agents(spark, base_dir):
    return agents.classify_agents(_records(spark, base_dir), _rules(spark, base_dir))


def unmatched_agents(spark, base_dir):
    return agents.unmatched_agents(_records(spark, base_dir), _rules(spark, base_dir))


def browser_counts(spark, base_dir):
    return agents.browser_counts(_records(spark, base_dir), _rules(spark, base_dir))


def browser_platform_counts(spark, base_dir):
    return agents.browser_platform_counts(_records(spark, base_dir), _rules(spark, base_dir))


def browser_status_counts(spark, base_dir):
    return agents.browser_status_counts(_records(spark, base_dir), _rules(spark, base_dir))


def crawler_share_daily(spark, base_dir):
    return agents.crawler_share_daily(_records(spark, base_dir), _rules(spark, base_dir))


def agent_rule_check(spark, base_dir):
    return agents.agent_rule_check(_rules(spark, base_dir))


# Pages

def page_traffic_daily(spark, base_dir):
    return pages.page_traffic_daily(_records(spark, base_dir))


def broken_link_report(spark, base_dir):
    return pages.broken_link_report(_records(spark, base_dir))


def page_transitions(spark, base_dir):
    return sessions.page_transitions(_records(spark, base_dir))


def page_scan_report(spark, base_dir, threshold=5):
    return pages.page_scan_report(_records(spark, base_dir), threshold)


def visitor_retention(spark, base_dir):
    return sessions.visitor_retention(_records(spark, base_dir))


# Documents and index writes

def visitor_doc_reconcile(spark, base_dir):
    return documents.visitor_doc_reconcile(_records(spark, base_dir), _docs(spark, base_dir))


def visitor_doc_body_types(spark, base_dir):
    return documents.visitor_doc_body_types(_docs(spark, base_dir))


def index_response_audit(spark, base_dir):
    return index_audit.index_response_audit(_responses(spark, base_dir))


def failed_index_writes(spark, base_dir):
    return index_audit.failed_index_writes(_responses(spark, base_dir))


def index_write_latency(spark, base_dir):
    return index_audit.index_write_latency(
        _records(spark, base_dir), read_table(spark, base_dir, "index_requests"), _responses(spark, base_dir))


def log_delivery_audit(spark, base_dir):
    return index_audit.log_delivery_audit(
        _records(spark, base_dir), read_table(spark, base_dir, "index_requests"), _responses(spark, base_dir))


# Topic positions

def offset_gap_report(spark, base_dir):
    return offsets.offset_gap_report(_records(spark, base_dir))


def producer_retry_report(spark, base_dir):
    return offsets.producer_retry_report(_records(spark, base_dir))


def latest_offset_commits(spark, base_dir):
    return offsets.latest_offset_commits(_commits(spark, base_dir))


def consumer_lag(spark, base_dir):
    return offsets.consumer_lag(_commits(spark, base_dir), _records(spark, base_dir))


def resume_backlog(spark, base_dir, app_id="visitor-windows"):
    return offsets.resume_backlog(_commits(spark, base_dir), _records(spark, base_dir), app_id)


# Trades

def trade_records(spark, base_dir):
    return trades.trade_records(_lines(spark, base_dir))


def trade_resend_report(spark, base_dir):
    return trades.trade_resend_report(_lines(spark, base_dir))


def trade_volume_by_symbol(spark, base_dir):
    return trades.trade_volume_by_symbol(_lines(spark, base_dir))


def trade_vwap_by_symbol(spark, base_dir):
    return trades.trade_vwap_by_symbol(_lines(spark, base_dir))


def trade_minute_bars(spark, base_dir):
    return trades.trade_minute_bars(_lines(spark, base_dir))


def trades_by_exchange_hour(spark, base_dir):
    return trades.trades_by_exchange_hour(_lines(spark, base_dir))


def receiver_trade_counts(spark, base_dir):
    return trades.receiver_trade_counts(_lines(spark, base_dir))


def corrected_trades(spark, base_dir):
    return trades.corrected_trades(_lines(spark, base_dir))


def approx_trade_price_quantiles(spark, base_dir):
    return trades.approx_trade_price_quantiles(_lines(spark, base_dir))


def unknown_agent_browser_guess(spark, base_dir):
    return agents.unknown_agent_browser_guess(_records(spark, base_dir), _rules(spark, base_dir))


def agent_version_counts(spark, base_dir):
    return agents.agent_version_counts(_records(spark, base_dir), _rules(spark, base_dir))
