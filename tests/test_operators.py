"""Tests for generic operators against plain Spark or Python equivalents and on skewed data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, physical_plan, settings, values
from wardstar.operators import joins
from wardstar.operators.components import connected_components
from wardstar.operators.keys import with_surrogate_keys
from wardstar.operators.ranking import rank_top_and_bottom, with_running_totals
from wardstar.operators.skew import find_hot_keys
from wardstar.operators.winners import first_per_key, desc_number_key, smallest
from wardstar.schemas import DOUBLE, LONG, STRING, make_schema
from wardstar.scratch import materialize

ROW_COUNT = 120_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a sixth are null and the rest unique."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(ROW_COUNT, numPartitions=24).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    key = F.nullif(F.col("id"), F.lit(2))
    return spark.range(0, ROW_COUNT, 2).select(
        key.alias("key"), (-F.col("id")).alias("value")
    )


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        values(df.select(F.spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how, null_safe):
    unsalted_df = joins.equi_join(skewed, lookup, ["key"], how, null_safe)
    salted_df = joins.lookup_join(skewed, lookup, ["key"], how, null_safe)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(values(salted_df)) == Counter(values(unsalted_df))


@pytest.mark.parametrize(
    "spread_by", [[], ["id"]], ids=["exact copies", "distinct rows"]
)
def test_salting_distributes_hot_keys_from_single_partition(
    skewed, lookup, as_if_large, spread_by
):
    df = skewed.select("key", *spread_by).coalesce(1)
    assert set(values(find_hot_keys(df, ["key"]), "key")) == {0, None}
    assert max_partition_share(df.join(lookup, "key", "left")) > 1 / 3
    salted_df = joins.lookup_join(df, lookup, ["key"], "left", spread_by=spread_by)
    assert max_partition_share(salted_df) < 1 / 4


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup):
    assert "SortMergeJoin" not in physical_plan(
        joins.lookup_join(skewed, lookup, ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "SortMergeJoin" in physical_plan(
            joins.lookup_join(skewed, lookup, ["key"])
        )


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize("threshold", ["10m", "20k", "-1"])
def test_existing_keys_are_matched_at_any_broadcast_threshold(spark, skewed, threshold):
    batch_df = create_df(
        spark, make_schema(key=LONG), [{"key": key} for key in (0, 1, 1, 2, None)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            joins.filter_new_rows(batch_df, skewed, ["key"]), [(1,), (1,), (None,)]
        )
        assert_same_rows(
            joins.filter_new_rows(batch_df, skewed, ["key"], null_safe=True),
            [(1,), (1,)],
        )
        assert_same_rows(
            joins.with_stored_flag(batch_df, skewed, ["key"], "is_stored"),
            [(0, True), (1, None), (1, None), (2, True), (None, None)],
        )


def test_join_with_large_history_distributes_duplicates_from_single_partition(
    skewed, as_if_large
):
    duplicates_df = skewed.select(F.lit(1).cast("long").alias("key")).coalesce(1)
    assert (
        max_partition_share(
            joins.filter_new_rows(duplicates_df, skewed, ["key"], null_safe=True)
        )
        < 1 / 3
    )


def test_history_pruning_for_large_batch_has_few_false_positives(skewed, as_if_large):
    batch_df = skewed.where(F.col("id") % 25 == 0)
    _, pruned_df = joins._prune_history(batch_df, skewed)
    candidate_rows = set(values(pruned_df))
    assert set(values(batch_df)) <= candidate_rows
    assert len(candidate_rows) < ROW_COUNT / 25 + ROW_COUNT / 50


def test_saturated_filter_or_key_type_mismatch_causes_no_false_negatives(
    skewed, as_if_large, monkeypatch
):
    batch_df = skewed.where(F.col("id") % 25 == 0)
    int_id_df = batch_df.withColumn("id", F.col("id").cast("int"))
    assert joins.filter_new_rows(int_id_df, skewed, ["id"]).isEmpty()
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    unmatched_df = batch_df.withColumn("key", F.lit(1).cast("long"))
    new_rows_df = joins.filter_new_rows(
        batch_df.union(unmatched_df), skewed, ["key", "id"], null_safe=True
    )
    assert_same_rows(new_rows_df, unmatched_df)


def test_surrogate_keys_are_unique_nearly_dense_and_balanced_with_duplicate_rows(
    skewed, as_if_large
):
    keyed_df = with_surrogate_keys(
        skewed.select("key").coalesce(2), "serial", above=500
    )
    surrogate_keys = values(keyed_df, "serial")
    assert len(set(surrogate_keys)) == ROW_COUNT
    assert 500 < min(surrogate_keys) and max(surrogate_keys) < 1.01 * ROW_COUNT
    assert max_partition_share(keyed_df.where(F.col("serial") > 0)) < 1 / 4


def test_salts_and_keys_are_deterministic_after_shuffle_output_loss(
    spark, skewed, lookup, as_if_large
):
    keyed_df = with_surrogate_keys(
        joins.lookup_join(skewed, lookup, ["key"]), "serial", above=0
    )
    first_run_rows = set(values(keyed_df))
    # Drop the map outputs as the scheduler does on executor loss, forcing the same plan to rerun.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(values(keyed_df)) == first_run_rows


def test_surrogate_keys_for_natural_keys_are_independent_of_partitioning(spark):
    def create_keyed_df(num_partitions):
        return with_surrogate_keys(
            spark.range(1000).repartition(num_partitions), "key", 0, ["id"]
        )

    assert_same_rows(create_keyed_df(1), create_keyed_df(7))


def test_first_per_key_sorts_nulls_last_and_strings_by_code_point(spark):
    rows = [
        (1, None, 9.0),
        (1, "😀", 9.0),
        (1, "ｚ", None),
        (1, "ｚ", -1.0),
        (None, None, None),
    ]
    schema = make_schema(key=LONG, text=STRING, number=DOUBLE)
    df = create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])
    deduplicated_df = first_per_key(
        df, ["key"], [smallest("text"), desc_number_key("number")]
    )
    assert_same_rows(deduplicated_df, rows[-2:])


def test_running_totals_match_window_functions(skewed, as_if_large):
    df = skewed.withColumn("group", F.nullif(F.col("id") % 5, F.lit(0)))
    order = [F.desc_nulls_first("key"), F.asc("id")]
    expected_df = df.withColumns(
        {
            "overall": F.row_number().over(Window.orderBy(*order)),
            "within": F.row_number().over(Window.partitionBy("group").orderBy(*order)),
        }
    )
    ranked_df = with_running_totals(df, order, {"overall": [], "within": ["group"]})
    assert set(values(ranked_df, *expected_df.columns)) == set(values(expected_df))


def test_top_and_bottom_rankings_overlap_for_small_tables(spark):
    rows = [
        {"id": "b", "x": 1.0},
        {"id": "a", "x": 1.0},
        {"id": "c", "x": 2.0},
        {"id": "d"},
    ]
    ranked_df = rank_top_and_bottom(
        create_df(spark, make_schema(id=STRING, x=DOUBLE), rows), "x", "id", size=2
    )
    assert_same_rows(
        ranked_df.drop("x"),
        [("top", 1, "c"), ("top", 2, "a"), ("bottom", 1, "a"), ("bottom", 2, "b")],
    )


@pytest.mark.parametrize("threshold", ["10m", "4k"])
def test_connected_components_with_long_chain_hub_and_random_edges(spark, threshold):
    rng = random.Random(3)
    chain_edges = [(vertex, vertex + 1) for vertex in range(300)]
    hub_edges = [(1000, vertex) for vertex in range(1001, 1500)]
    random_edges = [
        (rng.randrange(2000, 2900), rng.randrange(2000, 2900)) for _ in range(400)
    ]
    edges = chain_edges + hub_edges + random_edges + chain_edges[:9] + [(5000, 5000)]

    component_by_vertex = {}
    for a, b in edges:
        merged = component_by_vertex.get(a, frozenset([a])) | component_by_vertex.get(
            b, frozenset([b])
        )
        component_by_vertex.update(dict.fromkeys(merged, merged))

    edges_df = materialize(
        create_df(
            spark, make_schema(a=LONG, b=LONG), [dict(a=a, b=b) for a, b in edges]
        )
    )
    actual = defaultdict(set)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for vertex, component_id in values(connected_components(edges_df)):
            actual[component_id].add(vertex)
    expected = {
        component for component in component_by_vertex.values() if len(component) > 1
    }
    assert set(map(frozenset, actual.values())) == expected
