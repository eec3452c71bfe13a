"""Predefined queries over a directory of Parquet tables. Each is a function of ``(spark, data_dir)``.

A query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the job's
output. If a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB query,
with timestamps in UTC, and the tests compare the two results.
"""
