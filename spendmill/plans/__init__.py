"""Predefined jobs that run on a directory of input tables.

Each job is a function of `(spark, data_dir)` that reads its tables, applies the operators with the standard report
parameters and returns a DataFrame. Jobs that write output take a `work_dir`, which defaults to a new directory under
the session's checkpoint directory. Input tables are never modified.

Each module has a matching `*_sql` module of equivalent DuckDB queries, which the tests use to verify the jobs.
"""
