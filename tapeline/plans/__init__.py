"""Batch jobs and reports, grouped by subject.

Each module contains DataFrame transformations, and named queries that take ``(spark, data_dir)`` and apply them to
the tables in a data directory. Queries that write output use a new directory under ``spark.checkpoint.dir``.
Constants ending in ``_SQL`` are independent DuckDB reference queries that the tests compare results against.
"""
