"""Batch jobs, grouped by domain.

A job is a function that takes a Spark session and a data directory and returns a DataFrame. Jobs that also
write files take an ``output`` directory. Each domain's ``sql.py`` holds equivalent DuckDB queries, which the
tests use as reference implementations.
"""
