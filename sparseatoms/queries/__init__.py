"""Predefined queries over a directory of Parquet tables. Each takes `(spark, sf_dir)`.

Each query runs one of the library's operators or jobs with fixed tables and arguments. Any output
files go to a new subdirectory of the checkpoint directory. If a query can be expressed in SQL, the
matching `_sql` module provides a DuckDB reference implementation that the tests compare against.
"""
