"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import query_duckdb, assert_same_rows, create_star, values
from wardstar import Star
from wardstar.definitions import sql_definition
from wardstar.plans.models.length_of_stay import predict_length_of_stay
from wardstar.plans.models.peer_groups import peer_groups
from wardstar.plans.models.readmission_risk import predict_readmission_risk
from wardstar.plans.models.volume_forecast import forecast_volume


@pytest.fixture
def star(spark, medium_data) -> Star:
    return Star.read(spark, medium_data)


def dated_facts(data_dir):
    return query_duckdb(data_dir, sql_definition("dated_facts")).to_pandas()


def query_exact_rows(data_dir, sql) -> list[tuple]:
    ctes = ", ".join(
        f"{n} AS ({sql_definition(n)})" for n in ("dated_facts", "hospital_facts")
    )
    result = query_duckdb(data_dir, f"WITH {ctes} SELECT * FROM ({sql})")
    return [tuple(row.values()) for row in result.to_pylist()]


def triple_from_year(star: Star, year: int, column: str) -> Star:
    factor = F.when(F.col("date_key") >= year * 10_000, 3).otherwise(1)
    return star.deriving(**{column: F.col(column) * factor})


def test_peer_groups_explain_at_least_half_of_variance(star):
    groups_pdf = peer_groups(star).toPandas()
    features = groups_pdf[["avg_readmission", "avg_los"]].assign(
        size=np.log(groups_pdf.total_encounters)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(groups_pdf.peer_group).transform("mean")
    assert set(groups_pdf.peer_group) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.5 * (features**2).sum().sum()


def test_peer_groups_cover_hospitals_with_all_three_features(spark, odd_data):
    expected_sql = """
        SELECT provider_id, sum(encounter_volume)::BIGINT AS size,
               avg(readmission_rate) AS rate, avg(avg_los_days) AS stay
        FROM hospital_facts GROUP BY ALL HAVING size > 0 AND rate + stay IS NOT NULL
    """
    groups_df = peer_groups(Star.read(spark, odd_data))
    assert_same_rows(
        groups_df.drop("peer_group"), query_exact_rows(odd_data, expected_sql)
    )


@pytest.mark.parametrize("count", [1, 3])
def test_identical_hospitals_share_peer_group(spark, count):
    features = {"encounter_volume": 5, "readmission_rate": 0.1, "avg_los_days": 2.0}
    facts = [{"hospital_key": key + 1, **features} for key in range(count)]
    assert (
        values(peer_groups(create_star(spark, facts, [{}] * count)), "peer_group")
        == [0] * count
    )


def test_los_model_outperforms_measure_mean_baseline(star, medium_data):
    training_pdf = (
        dated_facts(medium_data).query("year < 2024").dropna(subset="measure_id")
    )
    predictions_pdf = (
        predict_length_of_stay(star).toPandas().dropna(subset="actual_los")
    )
    measure_means = training_pdf.groupby("measure_id").avg_los_days.mean()
    baseline = predictions_pdf.measure_id.map(measure_means).fillna(
        training_pdf.avg_los_days.mean()
    )
    mae = (predictions_pdf.predicted_los - predictions_pdf.actual_los).abs().mean()
    assert mae <= 0.85 * (baseline - predictions_pdf.actual_los).abs().mean()


def test_los_model_has_no_holdout_leakage(star):
    perturbed_df = predict_length_of_stay(triple_from_year(star, 2024, "avg_los_days"))
    assert_same_rows(
        perturbed_df.drop("actual_los"), predict_length_of_stay(star).drop("actual_los")
    )


def test_los_is_predicted_for_every_fact_outside_training_set(spark, odd_data):
    expected_sql = """
        SELECT encounter_key, provider_id, measure_id, avg_los_days FROM dated_facts
        WHERE measure_id IS NOT NULL AND (year >= 2024 OR avg_los_days IS NULL)
    """
    predictions_df = predict_length_of_stay(Star.read(spark, odd_data))
    assert_same_rows(
        predictions_df.drop("predicted_los"), query_exact_rows(odd_data, expected_sql)
    )
    assert all(0 <= los < np.inf for los in values(predictions_df, "predicted_los"))
    assert values(
        predict_length_of_stay(create_star(spark, [{}])), "predicted_los"
    ) == [1.0]


def test_risk_model_meets_auc_threshold(star):
    predictions_pdf = (
        predict_readmission_risk(star).toPandas().dropna(subset="next_year_high")
    )
    is_high = predictions_pdf.next_year_high.astype(bool)
    concordant_pairs = (
        predictions_pdf.risk.rank()[is_high].sum()
        - is_high.sum() * (is_high.sum() + 1) / 2
    )
    assert concordant_pairs / (is_high.sum() * (~is_high).sum()) >= 0.70


def test_risk_model_has_no_leakage_from_later_years(star):
    def predict_risk_by_provider(input_star):
        predictions_df = predict_readmission_risk(input_star).where("year = 2023")
        return dict(values(predictions_df, "provider_id", "risk"))

    assert predict_risk_by_provider(
        triple_from_year(star, 2024, "readmission_rate")
    ) == pytest.approx(predict_risk_by_provider(star))


def test_risk_predictions_include_actual_outcome(spark, odd_data):
    expected_sql = """
        WITH rates AS (
            SELECT provider_id, year, avg(readmission_rate) AS rate,
                   round(rate, 9) > round(avg(rate) OVER (PARTITION BY year), 9) AS is_high
            FROM dated_facts WHERE readmission_rate IS NOT NULL GROUP BY provider_id, year
        )
        SELECT own.provider_id, own.year, own.rate, next.is_high
        FROM rates AS own
        LEFT JOIN rates AS next ON next.provider_id = own.provider_id AND next.year = own.year + 1
        WHERE own.year >= 2023
    """
    predictions_df = predict_readmission_risk(Star.read(spark, odd_data))
    assert_same_rows(
        predictions_df.drop("risk"), query_exact_rows(odd_data, expected_sql)
    )
    assert all(0 <= risk <= 1 for risk in values(predictions_df, "risk"))


def test_forecast_outperforms_region_mean_baseline(star, medium_data):
    training_pdf = dated_facts(medium_data).query("year < 2024")
    forecast_pdf = forecast_volume(star).toPandas()
    baseline = forecast_pdf.region.map(
        training_pdf.groupby("region").encounter_volume.sum() / 72
    )
    total_abs_error = (
        (forecast_pdf.forecast_encounters - forecast_pdf.actual_encounters).abs().sum()
    )
    assert (
        total_abs_error <= 0.8 * (baseline - forecast_pdf.actual_encounters).abs().sum()
    )


def test_forecast_has_no_leakage_from_target_year(star):
    perturbed_df = forecast_volume(triple_from_year(star, 2024, "encounter_volume"))
    original_df = forecast_volume(star)
    assert_same_rows(
        perturbed_df.drop("actual_encounters"), original_df.drop("actual_encounters")
    )


def test_forecast_reproduces_stable_seasonality_and_excludes_new_regions(spark):
    march_facts = [
        {"date_key": y * 10_000 + 301, "encounter_volume": 9} for y in range(2018, 2025)
    ]
    new_region_fact = {"hospital_key": 2, "date_key": 20240101, "encounter_volume": 5}
    forecast_df = forecast_volume(
        create_star(spark, [*march_facts, new_region_fact], [{}, {"region": "West"}])
    )
    volumes = [9 if month == 3 else 0 for month in range(1, 13)]
    assert_same_rows(
        forecast_df,
        [(None, 2024, m, v, float(v)) for m, v in enumerate(volumes, start=1)],
    )
