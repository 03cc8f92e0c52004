"""Predefined jobs and reports, each a function taking ``(spark, data_dir)``.

``data_dir`` contains the shop's seven Parquet tables. Plans treat them as read-only and write to a
scratch directory under ``spark.checkpoint.dir``. Most plans have a matching ``*_SQL`` constant
with the equivalent DuckDB query, which the tests use to verify the result.
"""
