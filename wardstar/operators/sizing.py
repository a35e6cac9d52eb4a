"""Broadcast and partitioning decisions based on size estimates, without running a Spark job."""

import math

from pyspark.sql import DataFrame

# Below about this much input per core, a file scan can't keep all cores busy.
_BYTES_PER_CORE = 2**20
# Minimum compressed input size that justifies a separate parsing task.
_BYTES_PER_TASK = 2**18
# About 350,000 fact rows in Parquet. These fit a small hash table even with one group per row.
GROUPED_BYTES_PER_TASK = 2**22


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``.

    The estimate is based on the scanned files and tends to be high after joins and aggregations.
    Call ``materialize`` first to get a result's actual size.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def grouping_tasks(*dfs: DataFrame) -> int | None:
    """Return a task count that bounds per-task input for a high-cardinality grouping of ``dfs``.

    The count scales with the scanned size, rounded up to a multiple of the core count. Returns
    ``None`` to defer to Spark if one wave of tasks is enough or the size is unknown.
    """
    spark = dfs[0].sparkSession
    plan_leaves = (
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    )
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in plan_leaves
        for i in range(leaves.size())
    )
    known_bytes = sum(
        size for size in sizes if size < spark._jconf.defaultSizeInBytes()
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(known_bytes / (num_cores * GROUPED_BYTES_PER_TASK))
    return num_waves * num_cores if num_waves > 1 else None


def repartition_for_parsing(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition documents read from a few small files to increase parsing parallelism.

    Compressed text costs far more to parse than its size suggests. An input that is already large
    enough to use all cores is returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _BYTES_PER_TASK)
    should_repartition = num_tasks > 1 and size_bytes < num_cores * _BYTES_PER_CORE
    return df.repartition(num_tasks, unique_key) if should_repartition else df
