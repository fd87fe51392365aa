"""Batch jobs, with one package per domain.

In each package, `queries` runs the jobs on a data directory, and `sql/` holds equivalent DuckDB
reference queries for the tests. The other modules operate on DataFrames from any source.
"""
