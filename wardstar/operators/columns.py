"""Helpers for column validation, schema alignment and DataFrame unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, required: Iterable[str], purpose: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"the rows for {purpose} lack {', '.join(missing)}; they have {', '.join(df.columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, purpose: str) -> DataFrame:
    """Select exactly the columns in ``schema`` by name and cast them to their declared types."""
    require_columns(df, schema.names, purpose)
    return df.to(schema)


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so downstream filters don't recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions. It cannot
    push a filter on generated columns below the generator, even one that yields a single row.
    """
    other_cols = [column(name) for name in df.columns if name not in names]
    generated = df.select(*other_cols, F.inline(F.array(F.struct(*names))))
    return generated.select(*map(column, df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of literals or scalar subqueries without starting Python workers."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema)
            )
        )
        for row in rows
    ]
    array_df = spark.range(1, numPartitions=1).select(F.array(*structs).alias("rows"))
    return array_df.select(F.inline("rows"))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, evaluated lazily when a report is read."""
    return df.select(F.count("*")).scalar()
