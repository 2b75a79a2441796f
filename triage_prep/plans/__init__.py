"""Batch jobs.

A job that takes ``(spark, data_dir)`` reads its tables from ``data_dir/<table>.parquet`` and
returns its result as a DataFrame. Jobs that also write files take ``output``; if it is omitted, the
files go to a new directory under the session's shared directory.

Where a job can be expressed in SQL, a ``*_SQL`` constant at the end of its module holds the
equivalent DuckDB query. The jobs never run that SQL: it is an independent reference implementation
that the tests compare them against.
"""
