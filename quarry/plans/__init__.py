"""Whole jobs. Each takes a session and a folder of Parquet tables (``<folder>/<name>.parquet``)
and returns a DataFrame; several also write files under the session's checkpoint folder.
A ``*_SQL`` constant beside a job states the same result as a DuckDB query over the raw
tables, used by the tests."""
