"""Model entry points. Each fits and applies a model to the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.models import (
    adjusted_scores,
    identities,
    length_of_stay,
    peer_groups,
    readmission_risk,
    volume_forecast,
)
from wardstar.plans.star import Star
from wardstar.sources.inputs import read_input


def link_hospital_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provider ids that are transitively linked by a shared site or phone number."""
    return identities.link_identities(read_input(spark, data_dir, "hospital_general"))


def measure_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hospitals, adjusting for the mix of measures that each reports."""
    return adjusted_scores.adjusted_scores(Star.read(spark, data_dir))


def hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups by volume, readmission rate and length of stay."""
    return peer_groups.peer_groups(Star.read(spark, data_dir))


def predict_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and holdout (2024 onward) lengths of stay, training on earlier years."""
    return length_of_stay.predict_length_of_stay(Star.read(spark, data_dir))


def predict_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hospital's risk of an above-average readmission rate in the next year."""
    return readmission_risk.predict_readmission_risk(Star.read(spark, data_dir))


def forecast_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's monthly encounters for 2024, alongside the actuals."""
    return volume_forecast.forecast_volume(Star.read(spark, data_dir))
