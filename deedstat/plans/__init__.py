"""Analyses and batch jobs for property sales.

Each analysis takes ``(spark, data_dir)``, where ``data_dir`` holds the register's Parquet tables,
and returns a DataFrame. Each ``*_sql`` module provides row-level DuckDB reference queries that the
tests compare with the corresponding Spark module.
"""
