"""Tests for parsing, rounding, calendar and clinical functions. Malformed inputs are synthetic."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, values
from wardstar import Calendar
from wardstar.functions import arithmetic, clinical, parsing
from wardstar.operators import cleaning
from wardstar.schemas import DOUBLE, INT, STRING, make_schema


def evaluate(spark, function, inputs, data_type=STRING) -> list:
    df = create_df(spark, make_schema(x=data_type), [{"x": value} for value in inputs])
    return values(df.select(function(F.col("x")).alias("y")), "y")


def assert_maps(spark, function, expected, data_type=STRING):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_only_exact_missing_markers_become_null(spark):
    missing = dict.fromkeys(["Not Available", "N/A", "", None])
    unchanged = {text: text for text in ["n/a", " ", "N/A ", "not available"]}
    assert_maps(spark, parsing.null_if_missing, missing | unchanged)


def test_parse_number(spark):
    valid = {"12.5": 12.5, "1e3": 1000.0, " -.5 ": -0.5, "+27.": 27.0, "1e-999": 0.0}
    invalid = [
        "1,204",
        "14%",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1\n",
        "1 2",
        "e3",
        "",
    ]
    assert_maps(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(" +-.019eEd", max_size=6), min_size=50))
def test_parse_number_matches_python_float(spark, texts):
    def parse_with_python(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, parsing.parse_number, texts) == [
        parse_with_python(text) for text in texts
    ]


def test_whole_number_rounds_half_away_from_zero(spark):
    cases = {
        12.5: 13,
        -2.5: -3,
        0.49999999999999994: 0,
        1e18: 10**18,
        2.0**63: None,
        None: None,
    }
    assert_maps(spark, parsing.whole_number, cases, DOUBLE)


def test_parse_date(spark):
    valid = {
        "07/01/2020": date(2020, 7, 1),
        "2/29/2020": date(2020, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = [
        "2/30/2020",
        "2/29/2021",
        "2020-07-01",
        "07/01/20",
        "7/1/2020\n",
        "0/1/2020",
        "1/1/0000",
    ]
    assert_maps(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_rounding_ignores_floating_point_error(spark):
    cases = {
        0.285: 0.29,
        0.28499999999999: 0.29,
        0.284999: 0.28,
        -0.125: -0.13,
        1e300: 1e300,
    }
    assert_maps(spark, lambda col: arithmetic.round_stable(col, 2), cases, DOUBLE)


def test_field_and_column_names_are_normalized_consistently(spark):
    names = {
        "Provider ID": "PROVIDER_ID",
        "zip-code": "ZIP_CODE",
        "City/Town ": "CITY/TOWN_",
    }
    assert_maps(spark, parsing.normalize_name, names)
    df = spark.range(1).select(*(F.lit(1).alias(name) for name in names))
    assert cleaning.normalize_column_names(df).columns == list(names.values())


def test_colliding_column_names_raise_error(spark):
    df = spark.range(1).select(F.lit(1).alias("zip code"), F.lit(2).alias("Zip-Code"))
    with pytest.raises(ValueError, match="ZIP_CODE"):
        cleaning.normalize_column_names(df)


def test_maps_states_to_regions(spark):
    known_regions = {"NY": "Northeast", "OH": "Midwest", "DC": "South"}
    assert_maps(
        spark,
        clinical.region_of,
        known_regions | dict.fromkeys(["CA", "PR", "ny", None], "West"),
    )


def test_category_uses_first_matching_rule(spark):
    cases = {
        "READMISSION after infection": "Readmission",
        "Fall precautions": "Infection",
        "Death from CLABSI": "Infection",
        "Deaths after complications": "Mortality",
        "Hip complications": "Complication",
        "Re-admission": "Other",
        None: "Other",
    }
    assert_maps(spark, clinical.category_of, cases)


def test_calendar_dimension(spark):
    rows_by_date = {row.full_date: row for row in Calendar().dimension(spark).collect()}
    assert (len(rows_by_date), min(rows_by_date), max(rows_by_date)) == (
        3287,
        date(2018, 1, 1),
        date(2026, 12, 31),
    )
    sunday = date(2023, 1, 1)
    assert rows_by_date[sunday] == (
        20230101,
        sunday,
        2023,
        1,
        1,
        "January",
        52,
        1,
        "Sun",
        True,
        2023,
        2,
    )
    assert rows_by_date[date(2023, 9, 30)][-2:] == (2023, 4)
    assert rows_by_date[date(2023, 10, 1)][-2:] == (2024, 1)


def test_calendar_matches_exactly_the_valid_date_keys_in_range(spark):
    keys_df = spark.range(20_180_000, 20_220_000).select(
        F.col("id").cast("int").alias("key")
    )
    edge_cases = [{"key": -20200101}, {"key": 2**31 - 1}, {}]
    keys_df = keys_df.union(create_df(spark, make_schema(key=INT), edge_cases))
    days = (date(2019, 1, 1) + timedelta(days=offset) for offset in range(731))
    matched_keys = values(
        keys_df.where(Calendar(2019, 2020).holds(F.col("key"))), "key"
    )
    assert sorted(matched_keys) == [int(f"{day:%Y%m%d}") for day in days]
