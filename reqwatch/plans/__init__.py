"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The accompanying ``*_sql`` modules provide equivalent DuckDB queries, used as reference implementations in tests.
"""
