"""Additive aggregates (sums and counts), from which means are derived as a final step.

A totals table has ``fact_count`` and, for each value column ``x``, ``x_sum`` and ``x_count``.
Because totals are additive, rows can be pre-aggregated before a join, rolled up to a coarser
grain, or merged into stored totals, with the same result as aggregating the original rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_totals(
    df: DataFrame, group_keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and the sums and non-null counts of ``value_columns``."""
    sums = [F.sum(name).alias(f"{name}_sum") for name in value_columns]
    counts = [F.count(name).alias(f"{name}_count") for name in value_columns]
    return df.groupBy(*group_keys).agg(F.count("*").alias("fact_count"), *sums, *counts)


def sum_totals_exprs(totals: DataFrame) -> list[Column]:
    """Return expressions that sum each sum and count column of ``totals``, keeping its name."""
    return [
        F.sum(name).alias(name)
        for name in totals.columns
        if name.endswith(("_sum", "_count"))
    ]


def roll_up_totals(totals: DataFrame, group_keys: Sequence[str | Column]) -> DataFrame:
    """Roll up ``totals`` to a coarser grain."""
    return totals.groupBy(*group_keys).agg(*sum_totals_exprs(totals))


def total(name: str) -> Column:
    """Return a value column's sum from a totals row, or null if it had no values."""
    return F.col(f"{name}_sum")


def mean(name: str) -> Column:
    """Return a value column's mean from a totals row, or null if it had no values."""
    return F.try_divide(f"{name}_sum", f"{name}_count")


def pooled_mean(name: str) -> Column:
    """Return an aggregate expression for the count-weighted mean across totals rows."""
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
