"""Hot key detection and deterministic salting for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.session import shuffle_partitions

# The fraction of rows sampled to detect hot keys, and the minimum sampled count for a hot key.
# These only affect how work is distributed: every row is processed regardless of the sample.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 10

# A hot key is split into salt buckets of about a quarter of the average partition size.
SALT_BUCKETS_PER_TASK = 4


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys and the number of salt buckets (``_fan_out``) for each.

    Each hot key has more than one bucket's share of the rows, so their number stays below
    ``SALT_BUCKETS_PER_TASK`` times the shuffle partition count, regardless of table size.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    sample_counts = (
        df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    sample_size = sample_counts.select(F.sum("count")).scalar()
    fan_out = F.ceil(F.try_divide(F.col("count") * num_buckets, sample_size)).cast(
        "int"
    )
    frequent_keys = sample_counts.where(F.col("count") >= MIN_SAMPLE_COUNT)
    return frequent_keys.select(*keys, fan_out.alias("_fan_out")).where(
        F.col("_fan_out") > 1
    )


def with_salt(
    df: DataFrame, name: str, num_buckets: Column, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add a salt column with values evenly distributed in ``[0, num_buckets)``.

    Unlike a random salt, it is stable across task retries. It is a hash of ``spread_by``, if
    given, whose columns should identify a row. Otherwise rows may be exact duplicates, so the salt
    is based on each row's position in its partition, made stable by sorting within partitions.
    """
    if spread_by:
        salt_source = F.xxhash64(*spread_by)
    else:
        df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
        salt_source = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    return df.withColumn(name, F.pmod(salt_source, num_buckets).cast("int"))
