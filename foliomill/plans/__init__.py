"""Predefined queries over a directory of the archive's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write a table use a
scratch directory; to keep the output, call the underlying job with your own path. The ``_sql``
modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
