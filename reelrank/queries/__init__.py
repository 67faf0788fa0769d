"""Predefined queries over a directory of tables, exposed as functions of `(spark, data_dir)`.

Queries that run a job write its output to a scratch directory. To keep the output, call the job
in `reelrank.plans` or `reelrank.streaming` directly. Each `*_sql` module provides DuckDB reference
SQL for the matching query module, and the tests compare its results with Spark's.
"""
