"""hitflow: web access-log analytics on Spark SQL and Structured Streaming.

The same DataFrame transforms serve batch backfills over landed tables and
live micro-batch streams: decode JSON hit records, keep running counts per
status, browser and visitor window, store replay-safe visitor documents,
audit index writes and consumer offsets, and ingest fixed-width trade files.
"""

__version__ = "0.1.0"
