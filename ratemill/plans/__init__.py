"""Predefined jobs for the rated-record tables.

Every job takes a SparkSession and the directory containing the tables, and returns a DataFrame. Jobs that
write files also take an ``output_dir``. Each ``<name>_sql`` module provides DuckDB SQL equivalents of the
deterministic jobs in ``<name>``, which the tests use as reference implementations.
"""
