"""Exact row numbers, running totals and top/bottom N without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.joins import equi_join
from wardstar.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    groupings: Mapping[str, Sequence[str]],
    weight: Column | None = None,
) -> DataFrame:
    """Add running totals of ``weight``, or 1-based row numbers if no weight is given.

    ``order_by`` must define a total order. ``groupings`` maps each output column to its grouping
    keys; with no keys, the total runs over the whole table. The input is range partitioned, and
    each partition's running total is offset by the total of the preceding partitions. No task
    holds more than one range, regardless of group size.
    """
    weight = F.lit(1).cast("long") if weight is None else weight
    # Range boundaries are sampled, so materialize to keep the partition assignment stable.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    result = partitioned
    for name, group_keys in groupings.items():
        window = Window.partitionBy("_range", *group_keys).orderBy(*order_by)
        running_total = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        weights = partitioned.groupBy("_range", *group_keys).agg(
            F.sum(weight).alias("_weight")
        )
        result = _with_partition_offsets(result, weights, group_keys)
        result = result.withColumn(name, F.col("_before") + running_total).drop(
            "_before"
        )
    return result.drop("_range")


def _with_partition_offsets(
    df: DataFrame, weights: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``_before``, the total weight of the row's group in all preceding range partitions."""
    if not group_keys:
        # Safe to collect: one value per shuffle partition, regardless of table size.
        weight_by_partition = dict(weights.collect())
        totals = [
            weight_by_partition.get(partition_id, 0)
            for partition_id in range(max(weight_by_partition, default=0))
        ]
        offsets = F.lit(list(accumulate(totals, initial=0)))
        return df.withColumn("_before", offsets[F.col("_range")])
    running_total = F.sum("_weight").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    )
    offsets = weights.select(
        "_range", *group_keys, (running_total - F.col("_weight")).alias("_before")
    )
    return equi_join(df, offsets, ["_range", *group_keys], null_safe=True)


def rank_top_and_bottom(
    df: DataFrame, value_column: str, tie_break: str, size: int
) -> DataFrame:
    """Return the top and bottom ``size`` rows by ``value_column``, with ``side`` and ``rank``.

    Null values are excluded, and ties on both sides are broken by ascending ``tie_break``.
    Each task emits only its local top or bottom ``size`` rows.
    """
    non_null = df.where(F.col(value_column).isNotNull())

    def rank_side(label: str, sort_key: Column) -> DataFrame:
        top_n = non_null.orderBy(sort_key, tie_break).limit(size)
        entry = F.struct(sort_key, F.col(tie_break), F.struct(*df.columns).alias("row"))
        sorted_entries = top_n.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        return sorted_entries.select(
            F.posexplode("entries").alias("index", "entry")
        ).select(
            F.lit(label).alias("side"),
            (F.col("index") + 1).alias("rank"),
            "entry.row.*",
        )

    return rank_side("top", -F.col(value_column)).unionByName(
        rank_side("bottom", F.col(value_column))
    )
