"""Declared schemas of the landed tables and a reader that uses them.

Tables are read with their schema declared (no inference), so the scan only
reads the columns a job needs and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEBLOG_RECORDS_SCHEMA = (
    "src_partition INT, src_offset BIGINT, record_ts TIMESTAMP, "
    "record_key STRING, value STRING")

AGENT_RULES_SCHEMA = (
    "rule_id INT, pattern STRING, browser STRING, browser_version STRING, "
    "platform STRING, device_type STRING, is_crawler BOOLEAN")

TRADE_LINES_SCHEMA = "source_file STRING, line_no BIGINT, line BINARY"

VISITOR_DOCS_SCHEMA = (
    "doc_id STRING, doc_index STRING, doc_type STRING, doc_version BIGINT, "
    "indexed_at TIMESTAMP, source STRING")

INDEX_RESPONSES_SCHEMA = (
    "request_id BIGINT, sent_at TIMESTAMP, doc_index STRING, doc_type STRING, "
    "doc_id STRING, op_result STRING, doc_version BIGINT, shards_total INT, "
    "shards_successful INT, shards_failed INT, failure_reason STRING")

INDEX_REQUESTS_SCHEMA = "request_id BIGINT, doc_index STRING, src_partition INT, src_offset BIGINT"

OFFSET_COMMITS_SCHEMA = (
    "app_id STRING, src_partition INT, committed_offset BIGINT, "
    "commit_ts TIMESTAMP, commit_meta STRING")

SCHEMAS = {
    "weblog_records": WEBLOG_RECORDS_SCHEMA,
    "agent_rules": AGENT_RULES_SCHEMA,
    "trade_lines": TRADE_LINES_SCHEMA,
    "visitor_docs": VISITOR_DOCS_SCHEMA,
    "index_responses": INDEX_RESPONSES_SCHEMA,
    "index_requests": INDEX_REQUESTS_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
