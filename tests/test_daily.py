"""Test failure handling in the daily job by injecting simulated errors."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import NOW, assert_same_rows, physical_plan, values
from wardstar import Warehouse, schemas
from wardstar.operators import sizing
from wardstar.operators.columns import MissingColumnsError
from wardstar.plans.loading import daily, dimensions, restart_drill
from wardstar.plans.loading.rollback import roll_back_load
from wardstar.plans.loading.star_schema import create_star_schema
from wardstar.plans.reports.views import refresh_kpi_views
from wardstar.scratch import materialize
from wardstar.session import shuffle_partitions
from wardstar.sources.inputs import input_path

NO_DELAY_RETRY = daily.RetryPolicy(delay_seconds=0)


@pytest.fixture
def locations(small_data):
    return dict.fromkeys(schemas.DATASETS, input_path(small_data, "source_pages"))


@pytest.fixture
def stored(spark, small_data):
    return Warehouse.sandbox(spark, small_data)


def make_flaky_step(failures: int, error: type[Exception] = OSError):
    def step(*args):
        step.calls += 1
        if step.calls <= failures:
            raise error("storage is away")
        return "done"

    step.calls = 0
    return step


def test_step_is_retried_at_most_twice():
    assert NO_DELAY_RETRY.run(make_flaky_step(failures=2)) == "done"
    failing_step = make_flaky_step(failures=3)
    with pytest.raises(OSError):
        NO_DELAY_RETRY.run(failing_step)
    assert failing_step.calls == 3


def test_missing_columns_error_is_not_retried():
    step = make_flaky_step(failures=1, error=MissingColumnsError)
    with pytest.raises(MissingColumnsError):
        NO_DELAY_RETRY.run(step)


def test_failed_step_skips_downstream_steps(monkeypatch, stored, locations):
    initial_fact_count = stored.facts.read().count()
    monkeypatch.setattr(daily, "merge_measures", make_flaky_step(failures=3))
    with pytest.raises(OSError):
        daily.run_daily_refresh(stored, locations, NOW, NO_DELAY_RETRY)
    assert stored.facts.read().count() == initial_fact_count
    assert values(daily.run_log(stored).read()) == [
        (NOW, "failed", "OSError: storage is away")
    ]


def test_crashed_run_commits_no_facts_and_restart_preserves_keys(stored, locations):
    initial_hospitals_df = stored.hospitals.read()
    initial_facts_df = stored.facts.read()
    restart_drill.run_until_crash(stored, locations, NOW, NO_DELAY_RETRY)
    hospitals_df = stored.hospitals.read()
    measures_df = stored.measures.read()
    assert hospitals_df.count() > initial_hospitals_df.count()
    assert_same_rows(stored.facts.read(), initial_facts_df)

    run = daily.run_daily_refresh(stored, locations, NOW, NO_DELAY_RETRY)
    assert_same_rows(stored.hospitals.read(), hospitals_df)
    assert_same_rows(stored.measures.read(), measures_df)
    inserted_count = stored.facts.read().count() - initial_facts_df.count()
    assert inserted_count == run.loaded["fact_encounters"].inserted > 0


def test_failed_quality_check_marks_run_as_failed(warehouse, empty_data):
    empty_locations = dict.fromkeys(
        schemas.DATASETS, input_path(empty_data, "source_pages")
    )
    assert not daily.run_daily_refresh(
        warehouse, empty_locations, NOW, NO_DELAY_RETRY
    ).succeeded
    assert values(daily.run_log(warehouse).read(), "status", "failure") == [
        ("failed", "dim_hospital row count: counted 0, needs >= 100")
    ]


def test_new_fact_files_contain_only_appended_rows(spark, stored, locations):
    seed_df = stored.facts.read()
    run = daily.run_daily_refresh(stored, locations, NOW, NO_DELAY_RETRY)
    inserted_count = run.loaded["fact_encounters"].inserted
    assert (
        stored.facts.read_files([stored.facts.data.path]).count() == inserted_count > 0
    )
    assert (
        spark.table(stored.facts.catalog_name).count()
        == seed_df.count() + inserted_count
    )
    files = sorted(stored.facts.read().inputFiles())
    refresh_kpi_views(stored)
    assert sorted(stored.facts.read().inputFiles()) == files


def test_undoable_run_and_rerun_can_be_rolled_back(stored, locations):
    initial_rows = {
        name: values(table.read()) for name, table in stored.star_tables.items()
    }
    for _ in range(2):
        daily.run_daily_refresh(stored, locations, NOW, NO_DELAY_RETRY, undoable=True)
    outcomes_df = roll_back_load(stored, NOW.date())
    assert set(values(outcomes_df, "outcome")) == {"removed", "restored", "untouched"}
    for name, table in stored.star_tables.items():
        assert_same_rows(table.read(), initial_rows[name])
    versions = [table.contents() for table in stored.star_tables.values()]
    assert set(values(roll_back_load(stored, NOW.date()), "outcome")) == {"untouched"}
    assert [table.contents() for table in stored.star_tables.values()] == versions


def test_view_partition_count_scales_with_fact_table_size(
    spark, stored, locations, monkeypatch
):
    target_partitions = 2 * spark.sparkContext.defaultParallelism
    bytes_per_task = (
        sizing.estimate_size_bytes(stored.facts.read()) // target_partitions
    )
    monkeypatch.setattr(sizing, "GROUPED_BYTES_PER_TASK", bytes_per_task)
    run = daily.run_daily_refresh(stored, locations, NOW, NO_DELAY_RETRY)
    for name in run.views.values():
        repartition_match = re.search(
            r"(\d+)\), REPARTITION_BY_NUM", physical_plan(spark.table(name))
        )
        assert int(repartition_match[1]) > target_partitions


def test_view_name_key_shuffles_scale_with_fact_table_size(
    spark, stored, locations, monkeypatch
):
    target_partitions = 2 * spark.sparkContext.defaultParallelism
    bytes_per_task = (
        sizing.estimate_size_bytes(stored.facts.read()) // target_partitions
    )
    monkeypatch.setattr(sizing, "GROUPED_BYTES_PER_TASK", bytes_per_task)
    run = daily.run_daily_refresh(stored, locations, NOW, NO_DELAY_RETRY)
    for name in run.views.values():
        plan = physical_plan(spark.table(name))
        assert not re.search(r"hashpartitioning\(hospital_name.*\byear#", plan)
        partition_counts = re.findall(r"hashpartitioning\(name_key.*, (\d+)\), ", plan)
        assert min(map(int, partition_counts)) > target_partitions


def test_hospital_key_assignment_and_write_tasks_scale_with_input(
    spark, warehouse, monkeypatch
):
    # The source records are synthetic.
    string_columns = dict.fromkeys(
        ["provider_id", *dimensions.HOSPITAL_ATTRIBUTES], F.expr("'P' || id")
    )
    records_df = spark.range(5000).withColumns(
        {**string_columns, "fetched_at": F.lit(NOW.isoformat())}
    )
    source_df = materialize(
        records_df.withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    )
    target_partitions = 3 * max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    monkeypatch.setattr(
        sizing,
        "GROUPED_BYTES_PER_TASK",
        sizing.estimate_size_bytes(source_df) // target_partitions,
    )
    create_star_schema(warehouse)
    assert dimensions.merge_hospitals(
        warehouse, source_df, NOW
    ) == dimensions.LoadCounts(5000)
    hospitals_df = warehouse.hospitals.read()
    partition_ids = {
        re.search(r"/part-(\d+)", file)[1] for file in hospitals_df.inputFiles()
    }
    assert len(partition_ids) > target_partitions / 2
    assert len(set(values(hospitals_df, "hospital_key"))) == 5000
