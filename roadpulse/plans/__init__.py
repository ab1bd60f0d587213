"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each job module has a matching `*_sql` module with DuckDB reference queries used by the tests.
"""
