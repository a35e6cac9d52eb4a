"""Test reports on small fact tables against manually calculated results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    settings,
    create_star,
    values,
)
from wardstar import Star, schemas
from wardstar.plans.loading.star_schema import create_star_schema, import_star
from wardstar.plans.reports import (
    dashboard,
    exports,
    measures,
    rollups,
    scorecards,
    trends,
    views,
)

READMISSIONS = [{"category": "Readmission"}]
INFECTIONS = [{"category": "Infection"}]


def make_monthly_facts(column, *months_and_values):
    return [
        {"date_key": month * 100 + 1, column: value}
        for month, value in months_and_values
    ]


def create_star_from_scores(spark, scores):
    facts = [
        {"hospital_key": key, "score": score}
        for key, score in enumerate(scores, start=1)
    ]
    return create_star(spark, facts, [{}] * len(scores))


def test_view_groups_same_name_hospitals_into_one_row(spark):
    facts = [
        {"hospital_key": key, "readmission_rate": rate / 10}
        for key, rate in [(1, 1)] * 3
    ]
    facts.append({"hospital_key": 2, "readmission_rate": 0.3})
    star = create_star(spark, facts, [{"hospital_name": "Mercy"}] * 2, READMISSIONS)
    result_df = views.kpi_view(star, "vw_readmission_rate")
    assert_same_rows(
        result_df.select("avg_readmission_rate", "hospital_count"), [(0.15, 2)]
    )


def test_patient_days_include_infections_with_null_index(spark):
    facts = [{"cauti_index": 2.0, "sample_size": 10}, {"sample_size": 30}]
    result_df = views.kpi_view(
        create_star(spark, facts, measures=INFECTIONS), "vw_cauti_index"
    )
    assert values(result_df, "avg_cauti_index", "total_patient_days") == [(2.0, 40)]


def test_views_are_not_materialized_and_reflect_later_loads(spark, warehouse):
    create_star_schema(warehouse)
    view_name = views.refresh_kpi_views(warehouse)["vw_encounter_volume"]
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert spark.table(view_name).isEmpty()
    import_star(warehouse, create_star(spark, [{"encounter_volume": 7}]))
    files = warehouse.facts.read().inputFiles()
    assert values(spark.newSession().table(view_name), "total_encounters") == [7]
    views.refresh_kpi_views(warehouse)
    assert warehouse.facts.read().inputFiles() == files


def test_yoy_change_skips_missing_years_and_uses_unrounded_rates(spark):
    facts = make_monthly_facts("readmission_rate", (201901, 0.154), (202201, 0.146))
    result_df = trends.readmission_yoy_by_state(
        create_star(spark, facts, measures=READMISSIONS)
    )
    assert values(result_df) == [
        (None, 2019, 0.15, None, None, None),
        (None, 2022, 0.15, None, 0.15, -5.19),
    ]


def test_measures_with_null_los_rank_first_ordered_by_name(spark):
    measure_rows = [{"measure_name": name} for name in ("long", None, "b", "a")]
    facts = [{"avg_los_days": 9.0}] + [{"diagnosis_key": key} for key in (2, 3, 4)]
    result_df = trends.los_top_measures(
        create_star(spark, facts, measures=measure_rows), size=3
    )
    assert values(result_df, "measure_name") == ["a", "b", None]


def test_rolling_cauti_reports_differ_in_weighting_and_gap_handling(spark):
    facts = make_monthly_facts(
        "cauti_index", (202001, 1.0), (202001, 3.0), (202002, 8.0), (202005, 11.0)
    )
    star = create_star(spark, facts, measures=INFECTIONS)
    assert values(trends.cauti_rolling_avg(star), "rolling_3m_avg") == [2, 5, 7]
    calendar_rolling_df = measures.rolling_cauti(star).orderBy("month")
    assert values(calendar_rolling_df, "rolling_index") == [2, 4, 4, 8, 11, 11, 11]


def test_growth_from_zero_is_null(spark):
    facts = make_monthly_facts(
        "encounter_volume", (202011, 100), (202012, 150), (202101, 0), (202104, 30)
    )
    growth = values(
        trends.volume_mom_growth(create_star(spark, facts)), "mom_growth_pct"
    )
    assert growth == [None, 50.0, -100.0, None]


def test_avg_readmission_weights_hospital_names_equally(spark):
    rates = [(1, 0.1), (1, 0.1), (1, 0.1), (2, 0.3), (3, None)]
    facts = [{"hospital_key": key, "readmission_rate": rate} for key, rate in rates]
    star = create_star(spark, facts, [{"hospital_name": name} for name in "ABC"])
    assert_same_rows(measures.avg_readmission(star), [(0.2, 2)])


def test_year_to_date_is_compared_with_a_single_month(spark):
    facts = make_monthly_facts(
        "readmission_rate", (202001, 0.1), (202002, 0.2), (202101, 0.3), (202102, 0.4)
    )
    star = create_star(spark, facts)
    yearly_df = measures.readmission_by_year(star).orderBy("year")
    assert values(yearly_df, "change_ratio") == [None, 1.333333]
    monthly_df = measures.readmission_year_to_date(star).where(
        "year = 2021 AND month IN (2, 3)"
    )
    assert_same_rows(
        monthly_df, [(2021, 2, 0.35, 0.2, 0.75), (2021, 3, 0.35, None, None)]
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (range(1, 12), [(11, 0.0), (10, 0.1), (2, 0.9), (1, 1.0)]),
        ([4, 4, 4], [(4, 0.0)] * 3),
        ([4], [(4, 0.0)]),
        ([1, 2, None], [(None, 0.0), (1, 1.0)]),
    ],
)
def test_percentile_tails(spark, scores, expected):
    result_df = scorecards.scorecard_percentile_tails(
        create_star_from_scores(spark, scores)
    )
    assert values(result_df, "composite_score", "score_percentile") == expected


def test_standard_scores_are_numerically_stable_with_large_offset(spark):
    result_df = scorecards.standardized_scorecard(
        create_star_from_scores(spark, [1e12 - 1, 1e12 + 1])
    )
    assert_same_rows(
        result_df.select("provider_id", "standard_score"),
        [("P01", 40.0), ("P02", 60.0)],
    )
    assert scorecards.standardized_scorecard(
        create_star_from_scores(spark, [0.1] * 3)
    ).isEmpty()


def test_proration_excludes_days_outside_calendar(spark):
    period = {"period_start": date(2017, 12, 22), "period_end": date(2018, 2, 9)}
    result_df = rollups.prorated_monthly_volume(
        create_star(spark, [{**period, "encounter_volume": 100}])
    )
    assert_same_rows(result_df, [(None, 2018, 1, 62.0, 1), (None, 2018, 2, 18.0, 1)])


def test_hospital_detail_filters_by_provider_id(spark):
    result_df = dashboard.hospital_detail(
        create_star_from_scores(spark, [1, 2, 3]), "P02"
    )
    assert values(result_df, "provider_id", "measure_id", "avg_score") == [
        ("P02", "M01", 2.0)
    ]


def test_row_level_security_matches_user_kpis_and_hides_rows_without_grants(
    spark, small_data
):
    star = Star.read(spark, small_data)
    grant_rows = [{"region": region} for region in ("South", "West", "West", None)]
    grants_df = create_df(spark, schemas.USER_REGIONS, grant_rows, user_login="ana")
    assert_same_rows(
        measures.headline_kpis(star.visible_to(grants_df, "ana")),
        dashboard.kpis_by_user(star, grants_df).drop("user_login", "hospital_count"),
    )
    unauthorized_star = star.visible_to(grants_df, "Ana")
    assert unauthorized_star.facts.isEmpty() and unauthorized_star.hospitals.isEmpty()


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (trends.readmission_yoy_by_state, ["state", "year"]),
        (trends.los_top_measures, ["hospital_type", "los_rank"]),
        (trends.cauti_rolling_avg, ["state", "year", "month"]),
        (trends.volume_mom_growth, ["region", "year", "month"]),
    ],
)
def test_trend_reports_are_sorted_with_nulls_last(spark, odd_data, report, order):
    keys = values(report(Star.read(spark, odd_data)), *order)
    assert keys == sorted(
        keys, key=lambda key: (key[0] is None, key[0] or "", *key[1:])
    )
    assert keys[-1][0] is None


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(measures.rolling_cauti(Star.read(spark, small_data)))
    assert "struct<hospital_key:bigint,date_key:int,cauti_index:double>" in plan
    assert (
        "IsNotNull(cauti_index)" in plan
        and "GreaterThanOrEqual(date_key,20180000)" in plan
    )


def test_large_hospital_dimension_is_not_broadcast(spark, small_data, as_if_large):
    plan = physical_plan(
        measures.headline_kpis(Star.read(spark, small_data), ["state"])
    )
    assert "Broadcast" not in plan
    assert "HashAggregate(keys=[hospital_key" in plan.split("SortMergeJoin")[1]


def test_league_table_export_is_sorted_across_files(
    spark, medium_data, as_if_large, tmp_path
):
    row_count = exports.export_league_table(
        Star.read(spark, medium_data), str(tmp_path)
    ).count()
    files = sorted(tmp_path.glob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["report_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))


def test_region_partition_contains_only_its_own_data(spark, tmp_path):
    hospitals = [
        {"hospital_name": "Mercy", "region": region}
        for region in ("South", "West", None)
    ]
    facts = [{"hospital_key": key, "sample_size": key} for key in (1, 2, 3)]
    exports.export_dashboard_dataset(
        create_star(spark, facts, hospitals), str(tmp_path)
    )
    south_dir, west_dir = sorted(tmp_path.glob("for_region=*"))
    for region_dir, key in ((south_dir, 1), (west_dir, 2)):
        assert pq.read_table(region_dir / "dataset=vw_avg_los")[
            "total_cases"
        ].to_pylist() == [key]
        assert pq.read_table(region_dir / "dataset=dim_hospital")[
            "hospital_key"
        ].to_pylist() == [key]
