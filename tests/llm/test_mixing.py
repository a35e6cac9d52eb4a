import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, edge_case_rows, collect_row_counts
from wardstar.llm.mixing import (
    LANDING_SIZE,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(60)
    balancing_vars = np.column_stack(
        [np.sort(rng.integers(0, 20, 60)) ** 3, np.ones(60)]
    )
    trials = np.array(
        [run_flight_phase(inclusion_probs, balancing_vars, rng) for _ in range(1000)]
    )
    assert np.allclose(trials @ balancing_vars, inclusion_probs @ balancing_vars)
    assert ((trials % 1 > 0).sum(axis=1) <= LANDING_SIZE).all()
    assert np.abs(trials.mean(axis=0) - inclusion_probs).max() < 0.06
    sample = run_landing_phase(trials[0], balancing_vars)
    assert set(sample) == {0, 1}
    assert (
        abs((sample - inclusion_probs) @ balancing_vars[:, 0])
        <= balancing_vars[:, 0].max() / 2
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sizes = {"B": 10, "a": 60, "é": 630, None: 300}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(create_documents_df(spark, rows), (1, 2, 3))
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        {"B": 30, "a": 180, "é": 592.5, None: 197.5}
    )


def test_applies_named_weights_with_reduced_budget(spark):
    rows = [(n, "one two", ["a", None, "left out"][n % 3]) for n in range(300)]
    groups = group_by_source(
        plan_mix(create_documents_df(spark, rows), {"a": 1, None: 4}, budget_share=0.5)
    )
    sampled_sizes = {
        source: sum(row.taken for row in group) for source, group in groups.items()
    }
    assert sampled_sizes == {"a": 60, None: 240, "left out": 0}


def test_skewed_source_sample_is_balanced_and_independent_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(4)
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), rng.choice("aaabcd"))
        for n in range(3000)
    ]
    plan_df = plan_mix(create_documents_df(spark, rows), (1, 2, 3), lane_rows=100)
    for group in group_by_source(plan_df).values():
        rate = group[0].target / group[0].source_size
        assert {row.copies for row in group} == {int(rate), int(rate) + 1}
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.005
        )
        assert sum(row.copies for row in group) == pytest.approx(
            rate * len(group), abs=5
        )
    rerun_df = plan_mix(
        create_documents_df(spark, rows[::-1], partitions=7), (1, 2, 3), lane_rows=100
    )
    assert collect_row_counts(rerun_df, "doc_id", "taken") == collect_row_counts(
        plan_df, "doc_id", "taken"
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, "", "a")], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    docs_df = create_documents_df(spark, rows)
    plan_df = plan_mix(docs_df, (1, 2, 3))
    assert collect_row_counts(plan_df, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    expected = Counter()
    for row in plan_df.collect():
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size
        expected[row.doc_id, row.source] += row.copies
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_row_counts(mixed_df, "doc_id", "source") == expected
