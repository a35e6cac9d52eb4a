"""Cleaning operators for raw string tables. All are projections and require no shuffle."""

import re
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame

from wardstar.functions.parsing import null_if_missing, parse_date, parse_number
from wardstar.operators.columns import column
from wardstar.schemas import string_columns


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Uppercase column names and replace spaces and hyphens with underscores."""
    names = [re.sub("[ -]", "_", name).upper() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def nullify_missing_markers(
    df: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Replace missing-value markers with null in the named string columns (default: all)."""
    return _convert_text(df, df.columns if names is None else names, null_if_missing)


def coerce_numbers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the named columns as numbers, skipping missing and non-string columns."""
    return _convert_text(df, names, parse_number)


def coerce_dates(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the named columns as dates, skipping missing and non-string columns."""
    return _convert_text(df, names, parse_date)


def _convert_text(
    df: DataFrame, names: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    requested = {name.lower() for name in names}
    targets = [name for name in string_columns(df.schema) if name.lower() in requested]
    return (
        df.withColumns({name: convert(column(name)) for name in targets})
        if targets
        else df
    )
