"""Jobs over landed tables: each takes a session and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
