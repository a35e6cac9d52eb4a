"""Tests for quality gate thresholds and integrity constraint audits."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import assert_same_rows, create_star, values
from wardstar.plans.quality import constraints, coverage, gate


def create_sized_star(spark, hospitals=100, measures=10, facts=500, keyless=0):
    rows = [{"diagnosis_key": i % measures + 1} for i in range(facts - keyless)]
    rows += [{"hospital_key": None}] * keyless
    return create_star(spark, rows, [{}] * hospitals, [{}] * measures)


def test_gate_passes_at_minimum_row_counts(spark):
    gate.enforce_gate(create_sized_star(spark))
    assert values(gate.gate_by_state(create_sized_star(spark))) == [
        (None, 100, 10, 500, None, True)
    ]


@pytest.mark.parametrize(
    ("sizes", "passed", "message"),
    [
        ({"hospitals": 99}, 0, "dim_hospital row count: counted 99"),
        ({"measures": 9, "facts": 1}, 1, "dim_diagnosis row count: counted 9"),
        ({"facts": 499}, 2, "fact_encounters row count: counted 499"),
        ({"keyless": 2}, 3, "Null hospital_key check: counted 2"),
    ],
)
def test_gate_stops_at_first_failure(spark, sizes, passed, message):
    star = create_sized_star(spark, **sizes)
    expected_statuses = ["passed"] * passed + ["failed"] + ["skipped"] * (3 - passed)
    assert values(gate.build_gate_report(star), "status") == expected_statuses
    with pytest.raises(gate.QualityGateError, match=message):
        gate.enforce_gate(star)


def test_gate_supports_custom_checks(spark):
    check = gate.Check("Negative scores", "fact_encounters", 0, "==", "score < 0")
    result = gate.run_gate(
        create_star(spark, [{"score": -1.0}, {"score": 1.0}, {}]), [check]
    )
    assert result == gate.GateResult(0, "Negative scores: counted 1, needs == 0")


def test_constraint_violations_are_counted_per_row(spark):
    hospitals = [
        {},
        {"provider_id": "P01"},
        {"provider_id": None},
        {"provider_id": None},
    ]
    facts = [
        {"date_key": 20200230},
        {"date_key": None, "hospital_key": 9, "diagnosis_key": None},
    ]
    star = create_star(
        spark, facts, hospitals, [{}, {"diagnosis_key": None, "category": "é" * 101}]
    )
    star = replace(star, facts=star.facts.union(star.facts.where("encounter_key = 1")))
    assert_same_rows(
        constraints.constraint_violations(star).where("violations > 0"),
        [
            ("dim_hospital", "provider_id", "unique", 2),
            ("dim_hospital", "provider_id", "not_null", 2),
            ("dim_diagnosis", "diagnosis_key", "primary_key", 1),
            ("dim_diagnosis", "category", "max_length", 1),
            ("fact_encounters", "encounter_key", "primary_key", 2),
            ("fact_encounters", "date_key", "foreign_key", 2),
            ("fact_encounters", "hospital_key", "foreign_key", 1),
        ],
    )


def test_nested_and_adjacent_periods_have_no_reporting_gap(spark):
    day_ranges = [(1, 10), (2, 3), (5, 6), (11, 12), (15, 15), (15, 15), (14, 13)]
    facts = [
        {"period_start": date(2020, 1, start), "period_end": date(2020, 1, end)}
        for start, end in day_ranges
    ]
    gaps_df = coverage.reporting_gaps(create_star(spark, facts))
    assert values(gaps_df) == [("P01", "M01", date(2020, 1, 13), date(2020, 1, 14), 2)]
