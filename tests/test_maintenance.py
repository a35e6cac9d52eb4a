"""Tests that maintenance jobs update the fact table correctly and are idempotent."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_definition,
    assert_same_rows,
    settings,
)
from wardstar import Star, Warehouse
from wardstar.plans.maintenance import revisions, summaries
from wardstar.sources.inputs import read_input


@pytest.fixture
def stored(spark, odd_data) -> Warehouse:
    return Warehouse.sandbox(spark, odd_data)


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["few changes", "many changes"])
def either_plan(spark, request):
    with settings(spark, request.param):
        yield


def index_by_key(df) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row["encounter_key"]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("job", "source", "columns"),
    [
        (revisions.enrich_length_of_stay, "los_reports", ["avg_los_days"]),
        (
            revisions.apply_score_corrections,
            "complications_deaths",
            ["score", "readmission_rate", "cauti_index"],
        ),
    ],
)
def test_update_applies_exactly_the_reported_changes(
    spark, odd_data, stored, job, source, columns
):
    source_df = read_input(spark, odd_data, source)
    expected = index_by_key(stored.facts.read())
    for key, change in index_by_key(job(stored, source_df)).items():
        expected[key].update({name: change[name] for name in columns})
    updated_df = stored.facts.read()
    assert index_by_key(updated_df) == expected

    assert job(stored, source_df).isEmpty()
    assert stored.facts.read().inputFiles() == updated_df.inputFiles()


def test_deduplication_removes_exactly_the_reported_rows(stored, either_plan):
    before = index_by_key(stored.facts.read())
    removed = index_by_key(revisions.deduplicate_facts(stored))
    remaining = index_by_key(stored.facts.read())
    assert remaining == {key: row for key, row in before.items() if key not in removed}
    assert all(duplicate["kept_key"] in remaining for duplicate in removed.values())
    assert revisions.deduplicate_facts(stored).isEmpty()


def test_summary_merge_is_idempotent_and_independent_of_batching(odd_data, stored):
    star = Star.of(stored)
    was_merged = [
        summaries.merge_into_volume_summary(
            stored,
            star.where(F.col("encounter_key") % 4 == batch_id),
            f"part{batch_id}",
        )
        for batch_id in (2, 0, 2, 3, 1, 0)
    ]
    assert was_merged == [True, True, False, True, True, False]
    summary = summaries.read_volume_summary(stored).toArrow()
    assert_matches_definition(summary, "refresh_volume_summary", odd_data)


def test_merges_small_batch_into_large_summary(spark, warehouse):
    def create_counts_df(*bounds):
        return spark.range(*bounds).selectExpr(
            "nullif(id, 0) AS key", "1L AS fact_count"
        )

    table = warehouse.analytics("counts")
    summaries.fold_in(table, create_counts_df(50_000), ["key"], "history")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        summaries.fold_in(table, create_counts_df(-1, 2), ["key"], "today")
    assert table.read().count() == 50_001
    assert_same_rows(
        table.read().where("fact_count > 1 OR key < 0"), [(-1, 1), (None, 2), (1, 2)]
    )
