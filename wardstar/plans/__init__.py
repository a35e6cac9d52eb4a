"""Batch jobs for loading, maintenance, data quality, reports and models.

Each package's ``queries`` module runs its jobs on a directory of input tables, as functions of
``(spark, data_dir)``. Its ``sql`` directory contains the equivalent DuckDB queries.
"""
