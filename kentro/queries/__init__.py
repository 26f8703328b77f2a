"""Predefined queries over a directory of standard tables. Each takes ``(spark, data_dir)``.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. The
``*_SQL`` constants are the equivalent DuckDB queries, which the tests use as a reference.
"""
