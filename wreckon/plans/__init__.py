"""Batch jobs. Each takes a session and a data source and returns a DataFrame.

Each ``_sql`` module holds DuckDB reference queries for the corresponding job module. The tests
compare the Spark results against them.
"""
