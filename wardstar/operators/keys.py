"""Surrogate key generation without a sequence, a global sort or a second pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.sizing import grouping_tasks
from wardstar.operators.skew import with_salt
from wardstar.session import shuffle_partitions

# Buckets (lanes) are hash partitioned, so several are needed per task to balance the load.
LANES_PER_TASK = 8


def with_surrogate_keys(
    df: DataFrame, name: str, above: int, natural_key: Sequence[str] = ()
) -> DataFrame:
    """Assign a unique key greater than ``above`` to each row with no value in column ``name``.

    Rows are salted into buckets and numbered within each, and the sequences are interleaved: with
    64 buckets, bucket 0 gets the offsets 1, 65, 129 and so on. Keys are therefore nearly
    contiguous and stable across task retries. Without a ``natural_key``, the input may contain
    exact duplicates.

    The number of buckets and tasks scales with the input to keep each task's sort bounded.
    """
    num_tasks = grouping_tasks(df)
    num_buckets = LANES_PER_TASK * max(
        num_tasks or 0, shuffle_partitions(df.sparkSession)
    )
    other_columns = [column for column in df.columns if column != name]
    existing_key = F.col(name) if name in df.columns else F.lit(None)
    window = Window.partitionBy("_lane").orderBy(
        existing_key.isNotNull(), *(natural_key or other_columns)
    )
    row_index = F.row_number().over(window).cast("long") - 1
    key = F.coalesce(existing_key, above + 1 + row_index * num_buckets + F.col("_lane"))
    salted = with_salt(df, "_lane", F.lit(num_buckets), spread_by=natural_key)
    if num_tasks:
        salted = salted.repartition(num_tasks, "_lane")
    return salted.select(key.alias(name), *other_columns)
