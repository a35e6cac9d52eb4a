"""Upserts and updates implemented as joins, since Parquet tables have no MERGE or UPDATE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.joins import anti_join_aggregate
from wardstar.operators.keys import with_surrogate_keys

MERGE_ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"


def update_rows(
    target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` in matched rows with the values from ``source``, including nulls.

    The key must be unique in ``source``. ``MERGE_ACTION_COLUMN`` marks the matched rows.
    """
    if not columns:
        return target.withColumn(MERGE_ACTION_COLUMN, F.lit(None).cast("string"))
    joined = target.join(
        source.select(key, F.struct(*columns).alias("_new")), key, "left"
    )
    is_matched = F.col("_new").isNotNull()
    updates = {
        name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
        for name in columns
    }
    updated = joined.withColumns(
        {**updates, MERGE_ACTION_COLUMN: F.when(is_matched, UPDATED)}
    )
    return updated.select(*target.columns, MERGE_ACTION_COLUMN)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_columns: Sequence[str],
    surrogate_key: str,
    max_key: int,
) -> DataFrame:
    """Return ``target`` with ``source`` merged in and ``MERGE_ACTION_COLUMN`` on affected rows.

    ``source`` has one row per non-null ``key`` and every target column except the surrogate key.
    Matched rows have their ``update_columns`` overwritten; if there are none, the merge is
    insert-only. New rows get a surrogate key greater than ``max_key``. No rows are deleted.
    """
    attributes = [name for name in target.columns if name != surrogate_key]
    if not update_columns:
        new_rows = anti_join_aggregate(source.select(*attributes), target, [key])
        inserted = with_surrogate_keys(new_rows, surrogate_key, max_key, [key])
        return target.unionByName(
            inserted.withColumn(MERGE_ACTION_COLUMN, F.lit(INSERTED)), True
        )

    incoming = source.select(key, F.struct(*attributes).alias("_new"))
    joined = target.withColumn("_is_stored", F.lit(True)).join(incoming, key, "full")
    is_new = F.isnull("_is_stored")
    in_source = F.isnotnull("_new")
    updates = {
        name: F.when(
            in_source if name in update_columns else is_new, F.col("_new")[name]
        ).otherwise(F.col(name))
        for name in attributes
    }
    action = F.when(is_new, INSERTED).when(in_source, UPDATED)
    merged = joined.withColumns({**updates, MERGE_ACTION_COLUMN: action}).select(
        *target.columns, MERGE_ACTION_COLUMN
    )
    return with_surrogate_keys(merged, surrogate_key, max_key, [key])
