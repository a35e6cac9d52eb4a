"""Tests that incremental loads and revisions read and rewrite only the affected partitions."""

import re
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    assert_same_rows,
    files_read,
    create_df,
    physical_plan,
    recorded_writes,
    settings,
    create_star,
    values,
)
from wardstar import Warehouse, schemas
from wardstar.operators.joins import filter_by_batch_ranges
from wardstar.plans.loading.facts import load_facts
from wardstar.plans.loading.star_schema import import_star
from wardstar.plans.maintenance import layout, revisions
from wardstar.scratch import materialize
from wardstar.sources.table import Table

MONTHS = [date(year, month, 1) for month in range(1, 13) for year in range(2018, 2026)]
JULY = date(2020, 7, 1)
RESULT = {"provider_id": "P01", "measure_id": "M01", "score": "2", "fetched_at": NOW}


@pytest.fixture
def history(spark, warehouse) -> Warehouse:
    """Load eight years of monthly facts, one undated fact and a duplicate of the ``JULY`` fact."""
    facts = [{"period_start": day, "score": 1.0} for day in (*MONTHS, None, JULY)]
    import_star(warehouse, create_star(spark, facts))
    return warehouse


def get_partition_years(files) -> set[int]:
    return {int(re.search(r"folder=(\d+)", file)[1]) for file in files}


def test_load_prunes_partitions_and_parses_input_once(spark, history, as_if_large):
    start_dates = ["12/1/2025", "12/2/2025", "3/1/2019", "unknown"]
    source_df = create_df(
        spark,
        schemas.COMPLICATIONS_DEATHS,
        [{"start_date": s} for s in start_dates],
        **RESULT
    )
    batch_df = materialize(source_df)
    with recorded_writes() as written_dfs:
        assert load_facts(history, batch_df, NOW, match_undated=True).inserted == 1
    assert get_partition_years(files_read(written_dfs, history.facts)) == {
        2025,
        2019,
        0,
    }
    assert sum(batch_df.inputFiles()[0] in df.inputFiles() for df in written_dfs) == 1


def test_highest_key_does_not_scan_data_files(history, monkeypatch):
    monkeypatch.delattr(Table, "read_files")
    keys = ("encounter_key", "hospital_key", "diagnosis_key")
    assert [history.highest_key(key) for key in keys] == [len(MONTHS) + 2, 1, 1]


def test_late_arriving_row_adds_only_its_month_to_scan(spark, history):
    def read_pruned_facts(*days):
        batch_df = create_df(
            spark, schemas.FACT_ENCOUNTERS, [{"period_start": day} for day in days]
        )
        return filter_by_batch_ranges(
            history.facts.read(), batch_df.select("period_start")
        )

    pruned_df = read_pruned_facts(
        date(2025, 11, 30), date(2025, 12, 5), date(2019, 3, 9)
    )
    period_starts = sorted(values(pruned_df, "period_start"))
    assert period_starts == [date(2019, 3, 1), date(2025, 11, 1), date(2025, 12, 1)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(period_start,2019-03-31)" in physical_plan(pruned_df)
    assert (
        values(read_pruned_facts(None), "period_start"),
        read_pruned_facts().count(),
    ) == ([None], 0)
    alternate_months = sorted(MONTHS)[::2]
    assert set(alternate_months) <= set(
        values(read_pruned_facts(*alternate_months), "period_start")
    )


@pytest.mark.parametrize("job", ["stays", "scores", "copies"])
def test_revision_rewrites_only_affected_partitions(spark, history, job):
    files_before = set(history.facts.read().inputFiles())
    records = [
        RESULT | {"start_date": "7/1/2020", "period_start": JULY, "los_days": 3.0}
    ]
    if job == "stays":
        changes_df = revisions.enrich_length_of_stay(
            history, create_df(spark, schemas.LOS_REPORTS, records)
        )
    elif job == "scores":
        corrections_df = create_df(spark, schemas.COMPLICATIONS_DEATHS, records)
        changes_df = revisions.apply_score_corrections(history, corrections_df)
    else:
        changes_df = revisions.deduplicate_facts(history)
    files_after = set(history.facts.read().inputFiles())
    assert set(values(changes_df, "period_start")) == {JULY}
    assert (
        get_partition_years(files_before - files_after)
        == get_partition_years(files_after - files_before)
        == {2020}
    )
    assert history.facts.read().count() == len(MONTHS) + 2 - (job == "copies")


def test_compaction_writes_files_with_non_overlapping_periods(history, as_if_large):
    shifted_df = history.facts.read().withColumns(
        {
            "encounter_key": F.col("encounter_key") + 1000,
            "period_start": F.date_add("period_start", 9),
        }
    )
    history.facts.append(shifted_df.coalesce(1))

    def count_overlapping_files() -> int:
        grouped_by_file = (
            history.facts.read()
            .dropna(subset="period_start")
            .groupBy(F.input_file_name())
        )
        date_ranges = sorted(
            values(grouped_by_file.agg(F.min("period_start"), F.max("period_start"))),
            key=lambda row: row[1:],
        )
        return sum(later[1] < earlier[2] for earlier, later in pairwise(date_ranges))

    expected_rows = values(history.facts.read())
    assert count_overlapping_files() > 0
    layout.compact_facts(history)
    assert count_overlapping_files() == 0
    assert_same_rows(history.facts.read(), expected_rows)
