"""Deduplication by key, and the sort keys that determine which row is kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, in ascending order of the ``order_by`` expressions.

    This uses an aggregation instead of a window, so each task reduces a key to one row before the
    shuffle, and streaming input is supported.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("winner")).select(*keys, "winner.*")


def smallest(name: str) -> Column:
    """Return an ascending sort key, with nulls last."""
    return F.struct(F.isnull(name), F.col(name))


def desc_number_key(name: str) -> Column:
    """Return a descending sort key for a numeric column, with nulls last."""
    return F.struct(F.isnull(name), -F.col(name))


def desc_timestamp_key(name: str) -> Column:
    """Return a descending sort key for a timestamp column, with nulls last."""
    return F.struct(
        F.isnull(name), F.lit("1970-01-01").cast("timestamp_ntz") - F.col(name)
    )
