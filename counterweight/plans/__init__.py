"""Batch jobs over the card-fraud dataset.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept ``output_dir``, which
defaults to a new directory under the session's shared directory. Each ``*_sql`` module holds the DuckDB reference
queries that the tests use to verify the corresponding jobs.
"""
