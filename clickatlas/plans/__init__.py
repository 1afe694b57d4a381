"""Jobs and queries over a folder of stored tables.

Each query function takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a DataFrame. Where DuckDB can state
the same result, the SQL sits beside the query as a constant, for tests.
"""
