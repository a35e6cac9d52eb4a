"""Tests for merging dimensions and appending facts."""

from datetime import date, datetime, time, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import EARLIER, NOW, assert_same_rows, create_df, create_star, values
from wardstar import Star, Warehouse, schemas
from wardstar.operators.columns import MissingColumnsError
from wardstar.plans.loading import facts
from wardstar.plans.loading.dimensions import (
    LoadCounts,
    merge_hospitals,
    merge_measures,
)
from wardstar.plans.loading.repairs import load_repaired_results
from wardstar.plans.loading.replay import replay_daily_loads
from wardstar.plans.loading.rollback import roll_back_load
from wardstar.plans.loading.star_schema import import_star
from wardstar.plans.loading.transform import transform_star
from wardstar.sources.inputs import read_input
from wardstar.sources.table import Table

JULY = date(2020, 7, 1)


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    """Seed the warehouse with one hospital, one measure, a matching fact and an orphaned fact."""
    star = create_star(
        spark,
        [
            {"period_start": JULY, "score": 10.0},
            {"hospital_key": 900, "diagnosis_key": 800},
        ],
        [
            {
                "hospital_name": "Old",
                "city": "Oak",
                "hospital_type": "Rural",
                "region": "South",
            }
        ],
        [{"measure_name": "Readmission with CAUTI", "category": "Readmission"}],
    )
    import_star(warehouse, star)
    return warehouse


def hospitals(spark, *rows):
    return create_df(spark, schemas.HOSPITAL_GENERAL, rows, fetched_at=NOW)


def create_results_df(spark, *rows):
    defaults = {
        "provider_id": "P01",
        "measure_id": "M01",
        "score": "15",
        "fetched_at": NOW,
    }
    return create_df(spark, schemas.COMPLICATIONS_DEATHS, rows, **defaults)


def test_merge_updates_only_tracked_attributes_of_existing_hospital(spark, stocked):
    source_df = hospitals(
        spark, {"provider_id": "P01", "hospital_name": "New", "city": "Elm"}
    )
    assert merge_hospitals(stocked, source_df, NOW) == LoadCounts(inserted=0, updated=1)
    (row,) = stocked.hospitals.read().collect()
    assert (row.hospital_key, row.city, row.created_at) == (1, "Oak", EARLIER)
    assert (row.hospital_name, row.hospital_type, row.region) == ("New", None, "West")
    assert row.updated_at == NOW


def test_merge_inserts_new_hospital_from_latest_record_with_unused_key(spark, stocked):
    source_df = hospitals(
        spark,
        {"provider_id": "P02", "hospital_name": "A", "fetched_at": EARLIER},
        {"provider_id": "P02", "hospital_name": "N/A"},
        {"provider_id": "P02", "hospital_name": "Z"},
        {"provider_id": "P02", "hospital_name": "Y"},
        {"provider_id": ""},
    )
    assert merge_hospitals(stocked, source_df, NOW) == LoadCounts(inserted=1, updated=0)
    merged_df = stocked.hospitals.read()
    existing_row, new_row = merged_df.orderBy("provider_id").collect()
    assert (existing_row.is_active, existing_row.updated_at) == (True, EARLIER)
    assert new_row.hospital_name == "Y" and new_row.hospital_key > 900

    assert merge_hospitals(stocked, source_df, NOW) == LoadCounts(inserted=0, updated=1)
    assert_same_rows(stocked.hospitals.read(), merged_df)


def test_merge_measures_is_insert_only(spark, stocked):
    source_df = create_results_df(
        spark, {"measure_name": "Renamed"}, {"measure_id": "m01", "score": None}
    )
    assert merge_measures(stocked, source_df, NOW) == LoadCounts(inserted=1)
    merged_df = stocked.measures.read()
    existing_row, new_row = merged_df.orderBy("diagnosis_key").collect()
    assert existing_row.measure_name == "Readmission with CAUTI"
    assert (new_row.measure_id, new_row.category) == (
        "m01",
        "Other",
    ) and new_row.diagnosis_key > 800

    assert merge_measures(stocked, source_df, NOW + timedelta(days=1)) == LoadCounts(
        inserted=0
    )
    assert_same_rows(stocked.measures.read(), merged_df)


def test_fact_load_appends_only_new_valid_rows(spark, stocked):
    new_row = {"start_date": "8/1/2020", "sample": "12.5"}
    rejected_rows = [
        {"start_date": "07/01/2020"},
        {"provider_id": "p01"},
        {**new_row, "score": "NaN"},
    ]
    source_df = create_results_df(spark, new_row, new_row, *rejected_rows)
    reasons = values(facts.quarantine_rejects(stocked, source_df).read(), "reason")
    assert sorted(reasons) == ["already_loaded", "no_score", "unknown_provider"]

    assert facts.load_facts(stocked, source_df, NOW).inserted == 2
    facts_df = stocked.facts.read()
    columns = [
        "date_key",
        "score",
        "encounter_volume",
        "readmission_rate",
        "cauti_index",
    ]
    assert_same_rows(
        facts_df.where("hospital_key = 1").select(*columns),
        [(20200101, 10.0, None, None, None), *[(20200801, 15.0, 13, 0.15, 15.0)] * 2],
    )
    assert len(set(values(facts_df, "encounter_key"))) == 4


@pytest.mark.parametrize(("match_undated", "second_time"), [(False, 1), (True, 0)])
def test_undated_results_are_reloaded_unless_match_undated_is_set(
    spark, stocked, match_undated, second_time
):
    source_df = create_results_df(spark, {"start_date": "pending"})
    insert_counts = [
        facts.load_facts(stocked, source_df, NOW, match_undated).inserted
        for _ in range(2)
    ]
    assert insert_counts == [1, second_time]
    assert max(values(stocked.facts.read(), "date_key")) == 20251231


def test_transform_stops_at_first_failing_step(spark, stocked):
    missing_column_df = create_results_df(spark, {"measure_id": "M02"}).drop(
        "measure_name"
    )
    with pytest.raises(MissingColumnsError, match="dim_diagnosis lack measure_name"):
        transform_star(
            stocked, hospitals(spark, {"provider_id": "P02"}), missing_column_df, NOW
        )
    assert [df.count() for df in Star.of(stocked).tables.values()] == [2, 1, 2]


def to_natural_key_tables(star: Star) -> list:
    """Return the star schema tables with natural keys in place of surrogate keys."""
    joined_facts_df = star.facts.join(
        star.hospitals.select("hospital_key", "provider_id"), "hospital_key", "left"
    ).join(star.measures.select("diagnosis_key", "measure_id"), "diagnosis_key", "left")
    surrogate_keys = ["encounter_key", "hospital_key", "diagnosis_key"]
    return [
        df.drop(*surrogate_keys)
        for df in (star.hospitals, star.measures, joined_facts_df)
    ]


def test_replay_matches_sequential_daily_loads(spark, odd_data):
    source_dfs = [read_input(spark, odd_data, name) for name in schemas.DATASETS]
    replay_warehouse = Warehouse.sandbox(spark, odd_data)
    daily_warehouse = Warehouse.sandbox(spark, odd_data)
    for load in (
        replay_daily_loads(replay_warehouse, *source_dfs).orderBy("load_date").collect()
    ):
        daily_dfs = [
            df.where(F.to_date("fetched_at") == load.load_date) for df in source_dfs
        ]
        next_morning = datetime.combine(load.load_date + timedelta(days=1), time(6))
        assert list(
            transform_star(
                daily_warehouse, *daily_dfs, next_morning, match_undated=True
            ).values()
        ) == [
            LoadCounts(load.hospitals_inserted, load.hospitals_updated),
            LoadCounts(load.measures_inserted),
            LoadCounts(load.facts_inserted),
        ]
    replayed_star = Star.of(replay_warehouse)
    for actual_df, expected_df in zip(
        to_natural_key_tables(replayed_star),
        to_natural_key_tables(Star.of(daily_warehouse)),
    ):
        assert_same_rows(actual_df, expected_df)
    for df in replayed_star.tables.values():
        keys = values(df, df.columns[0])
        assert len(set(keys)) == len(keys)


def test_repaired_results_load_once_and_others_stay_quarantined(spark, stocked):
    new_row = {"start_date": "8/1/2020"}
    recoverable_rows = [{"provider_id": " p01", "start_date": "9/1/2020"}] * 2 + [
        {"measure_id": "0M01"}
    ]
    unrecoverable_rows = [
        {"provider_id": "p01", **new_row},
        {"provider_id": "P1"},
        {"measure_id": "N/A"},
    ]
    source_df = create_results_df(
        spark, new_row, *recoverable_rows, *unrecoverable_rows
    )
    quarantine = facts.quarantine_rejects(stocked, source_df)
    facts.load_facts(stocked, source_df, NOW)
    recovered_df = load_repaired_results(stocked, NOW)
    assert_same_rows(
        recovered_df.select(
            "delivered_provider_id", "delivered_measure_id", "date_key"
        ),
        [
            (" p01", "M01", 20200901),
            (" p01", "M01", 20200901),
            ("P01", "0M01", 20251231),
        ],
    )
    assert load_repaired_results(stocked, NOW).isEmpty()
    assert (
        quarantine.read().count(),
        len(set(values(stocked.facts.read(), "encounter_key"))),
    ) == (3, 6)


def test_repair_retry_accounts_for_intervening_loads(spark, stocked):
    start_dates = ("09/01/2020", "10/01/2020")
    recoverable_df = create_results_df(
        spark, *({"provider_id": " p01", "start_date": day} for day in start_dates)
    )
    facts.quarantine_rejects(stocked, recoverable_df)
    with patch.object(Table, "append", side_effect=OSError), pytest.raises(OSError):
        load_repaired_results(stocked, NOW)
    facts.load_facts(
        stocked, create_results_df(spark, {"start_date": start_dates[0]}), NOW
    )
    max_key = stocked.highest_key("encounter_key")

    (recovered_row,) = load_repaired_results(stocked, NOW).collect()
    assert recovered_row.date_key == 20201001 and recovered_row.encounter_key > max_key


def test_rollback_retains_rows_required_by_later_loads(spark, stocked):
    monday, tuesday, wednesday = (
        {"fetched_at": datetime(2025, 12, day)} for day in (22, 23, 24)
    )
    hospitals_df = hospitals(
        spark,
        {"provider_id": "P01", "hospital_name": "Monday", **monday},
        *(
            {"provider_id": f"P0{n}", "hospital_name": "Tuesday", **tuesday}
            for n in (1, 2, 3, 4)
        ),
        {"provider_id": "P03", "hospital_name": "Wednesday", **wednesday},
    )
    results_df = create_results_df(
        spark,
        {"provider_id": "P02", "measure_id": "M02", **tuesday},
        {"provider_id": "P04", **wednesday},
    )
    replay_daily_loads(stocked, hospitals_df, results_df, undoable=True)
    outcomes_df = roll_back_load(stocked, date(2025, 12, 23))
    assert_same_rows(
        outcomes_df.select(
            "natural_id", "outcome", "name", "facts_removed", "facts_left"
        ),
        [
            ("P01", "restored", "Monday", 0, 1),
            ("P02", "removed", None, 1, 0),
            ("P03", "retained", "Wednesday", 0, 0),
            ("P04", "retained", "Tuesday", 0, 1),
            ("M01", "untouched", "Readmission with CAUTI", 0, 2),
            ("M02", "removed", None, 1, 0),
        ],
    )
    restored_df = stocked.hospitals.read().where("provider_id = 'P01'")
    assert values(restored_df, "hospital_key", "updated_at") == [
        (1, datetime(2025, 12, 23, 6))
    ]
