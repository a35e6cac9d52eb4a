"""Test that KPI views keep shuffles small and task sizes bounded as facts grow. Names are fictional."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    physical_plan,
    recorded_writes,
    settings,
    create_star,
    values,
)
from wardstar.operators import sizing
from wardstar.plans.loading.star_schema import create_star_schema, import_star
from wardstar.plans.reports import exports, views
from wardstar.plans.star import Star
from wardstar.scratch import materialize
from wardstar.session import shuffle_partitions

FACT_COUNT = 240_000


@pytest.fixture(scope="module")
def star(spark):
    """Build a skewed star schema in which hospital 1 has half of the facts.

    Hospitals 2 and 3 share a name, as do the two measures.
    """
    names = ["Network", "Mercy", "Mercy", *(f"Clinic {key}" for key in range(4, 102))]
    hospitals = [{"hospital_name": name, "region": "West"} for name in names]
    fact = {"sample_size": 1, "encounter_volume": 1, "avg_los_days": 3.0, "score": 2.0}
    base_star = create_star(spark, [fact], hospitals, [{"measure_name": "Hip"}] * 2)
    key_exprs = {
        "encounter_key": F.col("id"),
        "hospital_key": F.expr(f"if(id < {FACT_COUNT // 2}, 1, id DIV 96 % 100 + 2)"),
        "diagnosis_key": F.expr("id % 2 + 1"),
        "date_key": F.expr(
            "int((2018 + id DIV 12 % 8) * 10000 + (id % 12 + 1) * 100 + 9)"
        ),
    }
    facts_df = (
        spark.range(FACT_COUNT)
        .crossJoin(base_star.facts)
        .withColumns(key_exprs)
        .drop("id")
    )
    return replace(base_star, facts=materialize(facts_df))


@pytest.fixture
def three_waves(spark, star, monkeypatch) -> int:
    """Lower the bytes-per-task target so the facts need at least the returned number of tasks."""
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing,
        "GROUPED_BYTES_PER_TASK",
        sizing.estimate_size_bytes(star.facts) // num_tasks,
    )
    return num_tasks


def count_rows_per_partition(df) -> Counter:
    return Counter(values(df.select(F.spark_partition_id().alias("task")), "task"))


def test_catalog_view_parallelism_scales_with_fact_size(
    spark, warehouse, star, three_waves
):
    create_star_schema(warehouse)
    import_star(warehouse, star)
    view_names = views.refresh_kpi_views(warehouse)
    partition_sizes = count_rows_per_partition(
        spark.table(view_names["vw_encounter_volume"])
    )
    assert partition_sizes.total() == 100 * 96
    assert len(partition_sizes) > min(three_waves, 100) / 2


def test_los_view_parallelism_scales_with_fact_size(star, three_waves):
    view_df = views.kpi_view(star, "vw_avg_los")
    partition_sizes = count_rows_per_partition(view_df)
    assert partition_sizes.total() == 100 * 32
    assert len(partition_sizes) > min(three_waves, 100) / 2
    assert values(
        view_df.select(F.sum("total_cases"), F.avg("avg_length_of_stay"))
    ) == [(FACT_COUNT, 3.0)]


def test_export_writes_no_intermediate_datasets(star, tmp_path):
    with recorded_writes() as writes:
        counts_df = exports.export_dashboard_dataset(star, str(tmp_path / "regions"))
    assert len(writes) == 6
    assert_same_rows(
        counts_df.where(F.isnotnull("case_total")),
        [
            ("West", "vw_avg_los", 100 * 32, FACT_COUNT),
            ("West", "vw_encounter_volume", 100 * 96, FACT_COUNT),
        ],
    )


def test_volume_view_shuffles_facts_once_and_distributes_skewed_key(star, as_if_large):
    view_df = views.kpi_view(star, "vw_encounter_volume").withColumn(
        "task", F.spark_partition_id()
    )
    skewed_rows = [row for row in view_df.collect() if row.hospital_name == "Network"]
    assert [row.total_encounters for row in skewed_rows] == [FACT_COUNT // 2 // 96] * 96
    assert max(Counter(row.task for row in skewed_rows).values()) < 96 / 2
    final_plan = physical_plan(view_df).partition("== Initial Plan ==")[0]
    shuffles = re.findall(r"\b(Reused|)Exchange .*REPARTITION_BY", final_plan)
    assert sorted(shuffles) == ["", "Reused"]


@pytest.fixture(scope="module")
def paired_star(star):
    """Return ``star`` with every hospital except the first sharing its name with one other."""
    name_expr = F.expr("concat('Clinic ', hospital_key DIV 2)")
    return replace(
        star, hospitals=star.hospitals.withColumn("hospital_name", name_expr)
    )


def test_catalog_view_parallelism_scales_with_duplicate_names(
    spark, warehouse, paired_star, three_waves
):
    create_star_schema(warehouse)
    import_star(warehouse, paired_star)
    view_names = views.refresh_kpi_views(warehouse)
    partition_sizes = count_rows_per_partition(
        spark.table(view_names["vw_encounter_volume"])
    )
    assert partition_sizes.total() == 51 * 96
    assert len(partition_sizes) > min(three_waves, 100) / 2
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_los_view_parallelism_scales_with_fact_size_for_duplicate_names(
    paired_star, three_waves
):
    view_df = views.kpi_view(paired_star, "vw_avg_los")
    partition_sizes = count_rows_per_partition(view_df)
    assert partition_sizes.total() == 51 * 32
    assert max(partition_sizes.values()) < partition_sizes.total() / 2
    assert values(
        view_df.select(F.sum("total_cases"), F.avg("avg_length_of_stay"))
    ) == [(FACT_COUNT, 3.0)]


def test_duplicate_hospital_key_is_counted_under_each_name(spark, monkeypatch):
    stays = [(1, 2.0), (2, 4.0), (2, 6.0), (3, 11.0)]
    facts = [
        {"hospital_key": key, "avg_los_days": days, "sample_size": 1}
        for key, days in stays
    ]
    hospitals = [(1, "Mercy"), (2, "Mercy"), (1, None), (1, None), (3, None)]
    duplicate_key_star = create_star(
        spark, facts, [{"hospital_key": k, "hospital_name": n} for k, n in hospitals]
    )
    monkeypatch.setattr(views, "grouping_tasks", lambda *tables: 4)
    view_df = views.kpi_view(duplicate_key_star, "vw_avg_los")
    assert_same_rows(
        view_df.select("hospital_name", "avg_length_of_stay", "total_cases"),
        [("Mercy", 4.0, 3), (None, 5.0, 3)],
    )


@pytest.mark.parametrize("name", views.KPI_VIEWS)
def test_regional_views_shuffle_only_hospital_dimension_by_name(
    paired_star, three_waves, name
):
    category = F.lit(views.KPI_VIEWS[name].category)
    star = replace(
        paired_star, measures=paired_star.measures.withColumn("category", category)
    )
    view_df = views.kpi_view(star, name, split_by="region")
    assert (
        sum(row[views.KPI_VIEWS[name].cases_column] for row in view_df.collect())
        == FACT_COUNT
    )
    final_plan = physical_plan(view_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(.*hospital_name", final_plan))
        == 1
    )


def test_volume_view_avoids_skew_when_all_hospitals_share_a_name(star, three_waves):
    same_name_star = replace(
        star, hospitals=star.hospitals.withColumn("hospital_name", F.lit("Mercy"))
    )
    view_df = views.kpi_view(same_name_star, "vw_encounter_volume")
    partition_sizes = count_rows_per_partition(view_df)
    assert partition_sizes.total() == 96
    assert max(partition_sizes.values()) < 96 / 2
    totals_df = view_df.select(F.sum("total_encounters"), F.avg("avg_quality_score"))
    assert values(totals_df) == [(FACT_COUNT, 2.0)]


def test_name_shuffle_parallelism_scales_with_hospital_count(
    spark, warehouse, monkeypatch
):
    hospitals = [{"hospital_name": f"Clinic {number // 2}"} for number in range(20_000)]
    facts = [{"hospital_key": key, "avg_los_days": float(key)} for key in (1, 2, 3)]
    create_star_schema(warehouse)
    import_star(warehouse, create_star(spark, facts, hospitals))
    stored_star = Star.of(warehouse)
    min_tasks = 2 * max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    bytes_per_task = sizing.estimate_size_bytes(stored_star.hospitals) // min_tasks
    monkeypatch.setattr(sizing, "GROUPED_BYTES_PER_TASK", bytes_per_task)
    catalog_view_df = spark.table(views.refresh_kpi_views(warehouse)["vw_avg_los"])
    for view_df in (views.kpi_view(stored_star, "vw_avg_los"), catalog_view_df):
        task_counts = re.findall(
            r"hashpartitioning\(\w*hospital_name.*, (\d+)\), ", physical_plan(view_df)
        )
        assert min(map(int, task_counts)) >= min_tasks
        los_df = view_df.select("hospital_name", "avg_length_of_stay")
        assert_same_rows(los_df, [("Clinic 0", 1.5), ("Clinic 1", 3.0)])


def get_executed_operators(df):
    """Yield the physical plan operators that ran when ``df`` was collected."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        yield node
        stack += [node.children().apply(n) for n in range(node.children().size())]


@pytest.mark.parametrize("name", views.KPI_VIEWS)
def test_regional_views_preaggregate_same_name_hospitals_before_shuffle(
    paired_star, three_waves, name
):
    view = views.KPI_VIEWS[name]
    measures_df = paired_star.measures.withColumn("category", F.lit(view.category))
    view_df = views.kpi_view(
        replace(paired_star, measures=measures_df), name, split_by="region"
    )
    assert sum(row[view.cases_column] for row in view_df.collect()) == FACT_COUNT
    shuffle_record_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_operators(view_df)
        if node.simpleString(25).startswith("Exchange hashpartitioning(name_key")
    ]
    assert max(shuffle_record_counts) == 100 * (96 if view.is_monthly else 2 * 32)


def test_volume_view_does_not_buffer_same_name_hospitals_in_one_task(
    spark, monkeypatch
):
    facts = [{"hospital_key": key, "encounter_volume": key} for key in (1, 2, 20_000)]
    same_name_star = create_star(spark, facts, [{"hospital_name": "Mercy"}] * 20_000)
    monkeypatch.setattr(views, "grouping_tasks", lambda *tables: 16)
    # Force a spill in any task that buffers a quarter of the hospitals.
    with settings(spark, {"spark.sql.windowExec.buffer.spill.threshold": "5000"}):
        view_df = views.kpi_view(same_name_star, "vw_encounter_volume")
        actual = [
            (row.hospital_name, row.state, row.total_encounters)
            for row in view_df.collect()
        ]
    assert actual == [("Mercy", None, 20_003)]
    spill_metrics = (
        node.metrics().get("spillSize") for node in get_executed_operators(view_df)
    )
    assert (
        sum(metric.get().value() for metric in spill_metrics if metric.isDefined()) == 0
    )
    assert not re.search(r"Sort \[\w*hospital_name", physical_plan(view_df))
