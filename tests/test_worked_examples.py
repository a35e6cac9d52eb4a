"""Test rollups, audits and charts on small synthetic datasets against manually calculated results."""

import json
from datetime import date, datetime, timedelta

from tests.support import EARLIER, NOW, assert_same_rows, create_df, create_star, values
from wardstar import schemas
from wardstar.plans.loading.star_schema import import_star
from wardstar.plans.models.adjusted_scores import adjusted_scores
from wardstar.plans.quality import coverage, deliveries, downloads, scores
from wardstar.plans.reports import (
    dashboard,
    measures,
    monitoring,
    rollups,
    scorecards,
    trends,
)

RATE = "readmission_rate"


def table(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_hospitals_df(spark, columns, *rows):
    return create_df(
        spark, schemas.HOSPITAL_GENERAL, table(columns, *rows), fetched_at=NOW
    )


def create_results_df(spark, columns, *rows):
    return create_df(
        spark, schemas.COMPLICATIONS_DEATHS, table(columns, *rows), fetched_at=NOW
    )


def pages(spark, columns, *rows):
    rows = [row | {"body": json.dumps(row["body"])} for row in table(columns, *rows)]
    return create_df(
        spark, schemas.SOURCE_PAGES, rows, dataset="hospital_general", http_status=200
    )


def test_excess_readmissions(spark):
    # The national rate is 40.8 / 204 = 0.2, so the standard deviation is 4 for 100 cases and 0.8 for 4.
    facts = table(
        f"hospital_key {RATE} sample_size", (1, 0.34, 100), (2, 0.048, 100), (3, 0.5, 4)
    )
    assert_same_rows(
        scorecards.excess_readmissions(create_star(spark, facts, [{}] * 3)),
        [
            ("P01", 100, 34.0, 20.0, 3.5, "worse"),
            ("P02", 100, 4.8, 20.0, -3.8, "better"),
            ("P03", 4, 2.0, 0.8, 1.5, "usual"),
        ],
    )


def test_adjusted_scores_control_for_measure_mix(spark):
    # Hospital 2 scores three times as high as hospital 1, but mostly reports the low-scoring measure.
    facts = table(
        "hospital_key diagnosis_key score", (1, 1, 1.0), (1, 2, 100.0), (2, 2, 300.0)
    )
    facts += table("hospital_key diagnosis_key score", *[(2, 1, 3.0)] * 8)
    first, second = (
        adjusted_scores(create_star(spark, facts, [{}] * 2, [{}] * 2))
        .sort("provider_id")
        .collect()
    )
    assert (first.raw_score, second.raw_score) == (50.5, 36.0)
    assert round(second.score_factor / first.score_factor, 6) == 3


def test_cube_counts_distinct_hospitals_across_years(spark):
    facts = table(
        f"hospital_key date_key {RATE}",
        (1, 20200101, 0.1),
        (1, 20210101, 0.3),
        (2, 20200101, 0.6),
    )
    star = create_star(
        spark, facts, table("hospital_name region", ("A", "South"), ("B", None))
    )
    cube_df = rollups.kpi_cube(star).where("rolled_up IN (3, 6, 7)")
    assert_same_rows(
        cube_df.select(
            "rolled_up", "region", "year", "hospital_count", "readmission_pct"
        ),
        [
            (3, "South", None, 1, 20.0),
            (3, None, None, 1, 60.0),
            (6, None, 2020, 2, 35.0),
            (6, None, 2021, 1, 30.0),
            (7, None, None, 2, 40.0),
        ],
    )


def test_fiscal_quarters_start_in_october(spark):
    facts = table(
        f"date_key encounter_volume {RATE} sample_size",
        (20200930, 1, None, 5),
        (20201001, 2, 0.1, 30),
        (20201231, 4, 0.5, 10),
        (20210401, 8, 0.2, 0),
    )
    assert_same_rows(
        rollups.fiscal_quarter_kpis(create_star(spark, facts)).drop(
            "region", "avg_los", "avg_cauti"
        ),
        [
            (2020, 4, 1, 1, None, None),
            (2021, 1, 6, 6, 0.3, 0.2),
            (2021, 3, 8, 14, 0.2, None),
        ],
    )


def test_volume_decomposition_distinguishes_null_state_from_subtotal(spark):
    facts = table("hospital_key encounter_volume", (1, 10), (2, 30), (3, 60))
    star = create_star(
        spark, facts, table("region state", ("S", "TX"), ("S", "TX"), ("S", None))
    )
    assert_same_rows(
        dashboard.volume_decomposition(star),
        [
            (0, None, None, None, 100, None),
            (1, "S", None, None, 100, 1.0),
            (2, "S", "TX", None, 40, 0.4),
            (2, "S", None, None, 60, 0.6),
            (3, "S", "TX", "P01", 10, 0.25),
            (3, "S", "TX", "P02", 30, 0.75),
            (3, "S", None, "P03", 60, 1.0),
        ],
    )


def test_readmission_matrix_total_averages_over_facts_not_years(spark):
    facts = table(
        f"date_key {RATE}",
        (20180101, 0.1),
        (20180601, 0.2),
        (20260101, 0.6),
        (20170101, 1.0),
    )
    matrix_df = dashboard.readmission_matrix(create_star(spark, facts))
    assert_same_rows(matrix_df, [("P01", None, 0.15, *[None] * 7, 0.6, 0.3)])


def test_late_arriving_facts_restate_yearly_kpis(spark):
    march = datetime(2020, 3, 31, 23)
    july = datetime(2022, 7, 1)
    facts = table(
        f"loaded_at encounter_volume {RATE}",
        (march, 5, 0.1),
        (july, None, 0.4),
        (july, 2, 0.4),
    )
    assert_same_rows(
        trends.kpi_restatement_by_load(create_star(spark, facts)),
        [
            (2020, date(2020, 3, 1), 1, 1, 5, 0.1),
            (2020, date(2022, 7, 1), 2, 3, 7, 0.3),
        ],
    )


def test_yearly_measures_compare_only_consecutive_years(spark):
    facts = table(
        f"date_key {RATE} cauti_index",
        (20200930, 0.2, 9.0),
        (20201001, 0.2, 1.0),
        (20210101, 0.25, 5.0),
        (20231231, 0.5, 2.0),
    )
    assert_same_rows(
        measures.yearly_measures(create_star(spark, facts), ["state"]).drop(
            "state", "total_encounters"
        ),
        [(2020, 0.2, None, 1.0), (2021, 0.25, 0.25, None), (2023, 0.5, None, 2.0)],
    )


def test_control_chart_resets_after_alert(spark):
    # Four indexes of 5 and sixteen of 0 have mean 1 and standard deviation 2, so each 5 adds 2 - 0.5.
    high_index_facts = table(
        "date_key cauti_index",
        *((key, 5.0) for key in (20201101, 20201201, 20210601, 20210701)),
    )
    star = create_star(
        spark,
        high_index_facts + [{"hospital_key": 2, "cauti_index": 0.0}] * 16,
        [{}] * 2,
    )
    assert_same_rows(
        monitoring.cauti_drift_alerts(star),
        [
            ("P01", 2020, 11, 1, 1.5, False),
            ("P01", 2020, 12, 1, 3.0, False),
            ("P01", 2021, 6, 1, 4.5, True),
            ("P01", 2021, 7, 1, 1.5, False),
            ("P02", 2020, 1, 16, 0.0, False),
        ],
    )


def test_peak_bed_demand_sums_overlapping_periods(spark):
    facts = table(
        "period_start period_end encounter_volume avg_los_days",
        (date(2017, 12, 30), date(2018, 1, 3), 5, 2.0),
        (date(2018, 1, 3), date(2018, 1, 4), 3, 2.0),
        (date(2018, 2, 1), date(2018, 2, 1), 5, 1.0),
    )
    assert_same_rows(
        monitoring.peak_bed_demand(create_star(spark, facts)),
        [("P01", 2018, 5, 17.0, 3.4, 5.0, date(2018, 1, 3))],
    )


def test_reporting_delays_are_exact_percentiles(spark):
    facts = [
        {"period_end": EARLIER.date() - timedelta(days)}
        for days in (*range(1, 10), 200)
    ]
    star = create_star(spark, facts, measures=[{"category": "Other"}])
    assert values(coverage.reporting_delays(star)) == [("Other", 2025, 10, 5, 9, 200)]


def test_reports_duplicate_hospital_names(spark):
    facts = table(f"hospital_key {RATE}", (1, 0.1), (1, 0.2), (2, 0.6))
    hospitals = table(
        "hospital_name state",
        ("Mercy", "TX"),
        ("Mercy", "TX"),
        ("Mercy", None),
        ("MERCY", "NY"),
    )
    duplicate_names_df = coverage.namesake_hospitals(
        create_star(spark, facts, hospitals)
    )
    assert_same_rows(duplicate_names_df, [("Mercy", 3, 1, 0.3, 0.15, 0.6)])


def test_id_repairs_include_only_unambiguous_matches(spark):
    star = create_star(
        spark, [], table("provider_id", ["007"], ["08"], ["008"], ["É1"], ["0"])
    )
    ids = [(" 7", "m01"), (" 7", "M01"), ("8", "N/A"), ("é1", None), ("00", "M1")]
    assert_same_rows(
        deliveries.find_id_repairs(
            create_results_df(spark, "provider_id measure_id", *ids), star
        ),
        [("provider_id", " 7", "007", 2), ("measure_id", "m01", "M01", 1)],
    )


def test_hospital_history_has_one_version_per_day_over_day_change(spark):
    snapshots = [("A", 1, 0), ("X", 2, 0), ("A", 2, 9), ("B", 4, 0), ("A", 5, 0)]
    rows = [("P", name, datetime(2025, 1, day, hour)) for name, day, hour in snapshots]
    history_df = deliveries.build_hospital_history(
        create_hospitals_df(spark, "provider_id hospital_name fetched_at", *rows)
    )
    assert_same_rows(
        history_df.select("version_no", "hospital_name", "valid_from", "valid_until"),
        [
            (1, "A", date(2025, 1, 1), date(2025, 1, 4)),
            (2, "B", date(2025, 1, 4), date(2025, 1, 5)),
            (3, "A", date(2025, 1, 5), None),
        ],
    )


def test_change_audit_includes_changes_ignored_by_merge(spark):
    existing_df = create_star(
        spark, [], table("hospital_name city state", ("Old", "Oak", "TX"))
    ).hospitals
    incoming_df = create_hospitals_df(
        spark, "provider_id hospital_name city state", ("P01", "N/A", "Elm", "TX")
    )
    assert_same_rows(
        deliveries.detect_hospital_changes(incoming_df, existing_df),
        [
            ("P01", "hospital_name", "Old", None, True),
            ("P01", "city", "Oak", "Elm", False),
        ],
    )


def test_length_check_counts_code_points_and_ignores_null_markers(spark):
    source_df = create_hospitals_df(
        spark, "state", ["T.X."], ["T.X."], ["N/A"], ["🙂🙂"], [None]
    )
    violations_df = deliveries.find_length_violations({"hospital_general": source_df})
    assert values(violations_df) == [("hospital_general", "state", "T.X.", 2, 4, 2)]


def test_profile_columns(spark):
    source_df = create_results_df(
        spark, "score", ["1"], ["1"], [" 1"], ["1d"], ["n/a"], ["N/A"], [""], [None]
    )
    profile_df = deliveries.profile_columns({"complications_deaths": source_df}).drop(
        "table_name"
    )
    assert_same_rows(
        profile_df.where("column_name IN ('score', 'footnote')"),
        [("score", 8, 1, 2, 4, 1, 2), ("footnote", 8, 8, 0, 0, 0, None)],
    )


def test_schema_drift_counts_records_and_pages_per_raw_field_name(spark):
    first_body = {"results": [{"City": "a"}, {"City": None}]}
    second_body = {"results": [{"City": "b", "a-b": 1}]}
    drift_df = downloads.schema_drift(
        pages(spark, "fetched_at body", (EARLIER, first_body), (NOW, second_body))
    )
    assert_same_rows(
        drift_df.drop("dataset"),
        [
            ("City", "CITY", True, 3, 2, EARLIER, NOW),
            ("a-b", "A_B", False, 1, 1, NOW, NOW),
        ],
    )


def test_download_completeness_deduplicates_pages(spark):
    pages_df = pages(
        spark,
        "download_id page_offset body",
        (1, 0, {"count": 3, "results": [{}, {}]}),
        (1, 0, {"count": 2, "results": [{}]}),
        (1, 2, {"results": [{}]}),
        (2, 0, {"count": 2, "results": [{}]}),
        (2, 1, "busy"),
        (3, 0, {"count": 1.0, "results": [{}]}),
    )
    assert_same_rows(
        downloads.download_completeness(pages_df).drop("dataset"),
        [
            (1, 3, 0, 3, 3, "complete"),
            (2, 2, 1, 2, 1, "short"),
            (3, 1, 0, None, 1, "unknown"),
        ],
    )


def test_screen_scores_returns_all_rows_not_quarantined(spark, warehouse):
    # The quartiles of five scores are the second and fourth (40 and 50), giving outlier bounds of 10 and 80.
    history = [{"score": score} for score in (1.0, 40.0, 45.0, 50.0, 99.0)]
    import_star(
        warehouse, create_star(spark, history, measures=[{"category": "Readmission"}])
    )
    accepted_rows = [
        ("M01", "10"),
        ("M01", "8e1"),
        ("M01", "0"),
        ("M01", "bad"),
        ("M09", "-1"),
    ]
    quarantined = {
        "-1": "negative",
        "101": "over_100",
        "9.9": "too_low",
        "80.1": "too_high",
    }
    source_df = create_results_df(
        spark,
        "measure_id score",
        *accepted_rows,
        *(("M01", score) for score in quarantined),
    )
    assert_same_rows(
        scores.screen_scores(warehouse, source_df),
        create_results_df(spark, "measure_id score", *accepted_rows),
    )
    assert (
        dict(
            values(scores.quarantined_scores_table(warehouse).read(), "score", "reason")
        )
        == quarantined
    )


def test_score_conflict_requires_two_sources_and_two_distinct_scores(spark):
    jan, feb, mar = (date(2020, month, 1) for month in (1, 2, 3))
    star = create_star(spark, table("period_start score", (jan, 1.5), (feb, 1.5)))
    feed_rows = [(jan, 1.5), (jan, 2.0), (jan, 2.0), (feb, 1.5), (mar, 1.0), (mar, 2.0)]
    feed_df = spark.createDataFrame(
        [("P01", "M01", *row) for row in feed_rows],
        ["provider_id", "measure_id", "period_start", "score"],
    )
    conflicts_df = scores.find_conflicting_scores({"feed": feed_df}, star)
    assert values(conflicts_df) == [("P01", "M01", jan, 3, 1, 2, 1.5, 2.0, 1)]
