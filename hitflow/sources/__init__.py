"""Readers for the landed tables and for live record streams."""

from hitflow.sources.tables import (
    AGENT_RULES_SCHEMA, INDEX_RESPONSES_SCHEMA, OFFSET_COMMITS_SCHEMA,
    TRADE_LINES_SCHEMA, VISITOR_DOCS_SCHEMA, WEBLOG_RECORDS_SCHEMA,
    read_table, table_path,
)

__all__ = [
    "AGENT_RULES_SCHEMA", "INDEX_RESPONSES_SCHEMA", "OFFSET_COMMITS_SCHEMA",
    "TRADE_LINES_SCHEMA", "VISITOR_DOCS_SCHEMA", "WEBLOG_RECORDS_SCHEMA",
    "read_table", "table_path",
]
