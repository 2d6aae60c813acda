"""Batch jobs. Each takes a Spark session and a source location and returns its main result.

Jobs that write output also take a ``target`` directory. It defaults to a new directory under
``spark.checkpoint.dir``, which is useful for trial runs.

Each ``*_sql`` module provides DuckDB reference queries for the corresponding jobs, written for
clarity rather than scale. The tests compare the Spark and DuckDB results.
"""
