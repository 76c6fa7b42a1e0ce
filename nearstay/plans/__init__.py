"""Named queries. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory holds the Parquet tables listed in `sources.tables`. These functions only wire those
tables to the library with its default settings. Any output a job writes goes to a scratch directory;
to persist it, call the job directly or use the CLI.

Where a result can be expressed in plain SQL, the query's sibling `_sql` module has the DuckDB equivalent.
"""
