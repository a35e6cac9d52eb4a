"""Test that each shuffle step returns the same rows after recomputing lost shuffle output."""

from collections import Counter
from contextlib import nullcontext
from unittest.mock import patch

import pytest

from tests.support import physical_plan, recorded_writes
from wardstar.llm import queries

SHUFFLE_QUERIES = [
    queries.similar_embeddings,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.deduplicated_passages,
    queries.packed_pieces,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_data, as_if_large, query
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    # Disable scratch cleanup: the steps are rerun below and still need their intermediate inputs.
    with recorded_writes() as step_dfs, patch(
        "wardstar.scratch.scratch_scope", nullcontext
    ):
        step_dfs.append(query(spark, small_data))
    shuffle_dfs = [df for df in step_dfs if "Exchange" in physical_plan(df)]
    assert shuffle_dfs
    for df in shuffle_dfs:
        expected = Counter(map(repr, df.collect()))
        # Unregister map outputs as the scheduler does on executor loss, so the same plan reruns.
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert Counter(map(repr, df.collect())) == expected
