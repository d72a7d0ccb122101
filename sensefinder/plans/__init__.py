"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<theme>_sql`` module holds DuckDB SQL reference queries for the jobs in ``<theme>``. The tests
compare job results against them.
"""
