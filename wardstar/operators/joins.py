"""Joins that handle skewed keys.

A side is broadcast only after its size is checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Larger inputs use a shuffle join with salted hot keys.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from wardstar.operators.sizing import fits_broadcast
from wardstar.operators.skew import find_hot_keys, with_salt
from wardstar.scratch import materialize

# A stream can't be sampled for hot keys in advance, so every key gets this many salt buckets.
STREAM_FAN_OUT = 32

# Maximum number of date ranges in a scan filter. A lower value only makes it less selective.
MONTH_RANGES = 32

# The Bloom filter uses one 64-bit word for every few keys, capped at 8 MB so that it can be
# broadcast. Additional keys only raise the false positive rate.
KEYS_PER_FILTER_WORD = 4
FILTER_WORDS = 2**20


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, optionally with null-safe equality, keeping the left key columns."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def anti_join_aggregate(
    aggregated: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the rows of ``aggregated`` with no match in ``other``, whose keys must be unique.

    Spark would push an anti join below the aggregation, where hot keys still cause skew.
    An outer join is used instead because it isn't pushed down.
    """
    flagged = other.select(*keys, F.lit(True).alias("_matched"))
    joined = equi_join(aggregated, flagged, keys, "left", null_safe)
    return joined.where(F.isnull("_matched")).drop("_matched")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If the lookup is too large to
    broadcast, hot keys are salted and their lookup rows are replicated to each salt bucket.
    Passing columns that identify a row in ``spread_by`` avoids a sort within partitions, and is
    required for streaming input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup can't keep its own unmatched rows, as {how!r} would"
        )
    if fits_broadcast(lookup):
        return equi_join(df, F.broadcast(lookup), keys, how, null_safe)

    if df.isStreaming:
        fan_out = F.lit(STREAM_FAN_OUT)
    else:
        # Materialize so that both join sides and any retried tasks see the same fan-outs.
        hot_keys = materialize(find_hot_keys(df, keys))
        if hot_keys.isEmpty():
            return equi_join(df, lookup, keys, how, null_safe)
        df = equi_join(df, F.broadcast(hot_keys), keys, "left", null_safe=True)
        lookup = equi_join(lookup, F.broadcast(hot_keys), keys, "left", null_safe=True)
        fan_out = F.coalesce("_fan_out", F.lit(1))

    if spread_by:
        salted = with_salt(df, "_salt", fan_out, spread_by)
    else:
        # Salting exact duplicates requires a sort within partitions, so limit it to hot keys.
        non_skewed = df.where(F.isnull("_fan_out")).withColumn("_salt", F.lit(0))
        salted = non_skewed.union(
            with_salt(df.where(F.isnotnull("_fan_out")), "_salt", fan_out)
        )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), fan_out - 1))
    )
    joined = equi_join(
        salted, replicated.drop("_fan_out"), [*keys, "_salt"], how, null_safe
    )
    return joined.drop("_salt", "_fan_out")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in ``stored``, preserving duplicates."""
    batch, stored_keys = _prune_history(batch, stored.select(*keys))
    return lookup_join(batch, stored_keys, keys, "left_anti", null_safe)


def with_stored_flag(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column`` to ``batch``: true if the row's keys exist in ``stored``, else null."""
    batch, stored_keys = _prune_history(batch, stored.select(*keys))
    flagged_keys = stored_keys.distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(batch, flagged_keys, keys, "left")


def _prune_history(
    batch: DataFrame, stored_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batch and the stored keys, cheaply pruned without losing any matches.

    A large history is filtered to the batch's ranges for each key, which enables file skipping.
    It is also filtered by the batch's keys at the scan, so few non-matching rows are shuffled.
    A small batch uses a broadcast semi join for this, and a large one uses a Bloom filter.
    """
    if fits_broadcast(stored_keys):
        return batch, stored_keys
    keys = stored_keys.columns
    batch = materialize(batch)
    batch_keys = batch.select(*keys)
    stored_keys = filter_by_batch_ranges(stored_keys, batch_keys)
    if not fits_broadcast(batch_keys):
        return batch, bloom_filter_by_keys(stored_keys, batch_keys).distinct()
    broadcast_keys = F.broadcast(batch_keys.distinct())
    matched_keys = equi_join(
        stored_keys, broadcast_keys, keys, "left_semi", null_safe=True
    )
    return batch, materialize(matched_keys.distinct())


def bloom_filter_by_keys(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``history`` to rows that may match ``batch`` on all of the batch's columns.

    Matching is null-safe, with possible false positives but no false negatives. Each key sets
    three bits in one word of a Bloom filter, which is stored as a small table of words.
    """
    keys = batch.columns
    if history.select(*keys).dtypes != batch.dtypes:
        # Equal values of different types have different hashes.
        return history
    num_words = min(batch.count() // KEYS_PER_FILTER_WORD + 1, FILTER_WORDS)
    word_index = F.pmod("_hash", F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (46, 52, 58)
        )
    )
    hashed_batch = batch.select(F.xxhash64(*keys).alias("_hash"))
    bloom_filter = hashed_batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    hashed_history = history.withColumn("_hash", F.xxhash64(*keys))
    return hashed_history.join(F.broadcast(bloom_filter), might_match).select(
        *history.columns
    )


def filter_by_batch_ranges(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``history`` to rows within the value ranges of every column of ``batch``.

    Date columns get one range per run of consecutive months, so a late-arriving row adds only its
    own month. Other columns get a single min/max range. Nulls are kept if the batch column has
    any. The bounds are literals, so Parquet statistics can be used to skip files.
    """

    def column_stats(field: StructField) -> Column:
        values = F.array(F.min(field.name), F.max(field.name)).cast("array<string>")
        if isinstance(field.dataType, DateType):
            values = F.collect_set(F.unix_date(F.trunc(field.name, "month")))
        return F.struct(values, F.bool_or(F.isnull(field.name)))

    batch_stats = batch.agg(*map(column_stats, batch.schema)).first()
    for field, (values, has_null) in zip(batch.schema, batch_stats):
        if isinstance(field.dataType, DateType):
            months = (
                [F.date_from_unix_date(F.lit(day)) for day in bounds]
                for bounds in _merge_month_ranges(values)
            )
            ranges = [(first, F.last_day(last)) for first, last in months]
        else:
            ranges = [[F.lit(bound).cast(field.dataType) for bound in values]]
        predicates = (F.col(field.name).between(low, high) for low, high in ranges)
        history = history.where(
            reduce(or_, predicates, F.isnull(field.name) & F.lit(bool(has_null)))
        )
    return history


def _merge_month_ranges(month_starts: Sequence[int]) -> list[tuple[int, int]]:
    """Merge consecutive months into (first month, last month) ranges.

    If there are more than ``MONTH_RANGES`` ranges, the closest ones are merged as well.
    """
    days = sorted(month_starts)
    gaps = [(start, end) for start, end in pairwise(days) if end - start > 31]
    largest_gaps = nlargest(MONTH_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted(chain(days[:1], *largest_gaps, days[-1:]))
    return list(zip(bounds[::2], bounds[1::2]))
