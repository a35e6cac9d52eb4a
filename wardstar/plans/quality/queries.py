"""Entry points that run the data quality checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.cleaning import coerce_numbers
from wardstar.plans.loading.facts import parse_results
from wardstar.plans.quality import (
    constraints,
    coverage,
    deliveries,
    downloads,
    gate,
    scores,
)
from wardstar.plans.star import Star
from wardstar.schemas import DATASETS, expected_fields
from wardstar.sources import csv_lines, pages
from wardstar.sources.inputs import input_path, read_input
from wardstar.sources.warehouse import Warehouse


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in DATASETS}


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four daily load checks. Use ``gate.enforce_gate`` to raise on failure."""
    return gate.build_gate_report(Star.read(spark, data_dir))


def dq_min_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each star schema table against its minimum row count, without stopping on failure."""
    return gate.build_gate_report(
        Star.read(spark, data_dir), gate.SIZE_CHECKS, stop_at_failure=False
    )


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the number of facts with a null hospital key is zero."""
    return gate.build_gate_report(Star.read(spark, data_dir), gate.KEY_CHECKS)


def dq_gate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each state's hospital, measure and fact counts against the gate's minimums."""
    return gate.gate_by_state(Star.read(spark, data_dir))


def dq_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored star schema's key, not-null, foreign-key and length constraints."""
    return constraints.constraint_violations(Star.read(spark, data_dir))


def dq_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that exceed their column's declared length."""
    return deliveries.find_length_violations(_read_raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column to show how cleaning and parsing will affect it."""
    return deliveries.profile_columns(_read_raw_tables(spark, data_dir))


def hospital_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which incoming changes the hospital merge will apply and which it will ignore."""
    incoming_df = read_input(spark, data_dir, "hospital_general")
    return deliveries.detect_hospital_changes(
        incoming_df, read_input(spark, data_dir, "dim_hospital")
    )


def hospital_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each provider's version history from raw records, as the dimension keeps none."""
    return deliveries.build_hospital_history(
        read_input(spark, data_dir, "hospital_general")
    )


def suggest_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed provider and measure IDs in the results, each with a suggested stored ID."""
    results = read_input(spark, data_dir, "complications_deaths")
    return deliveries.find_id_repairs(results, Star.read(spark, data_dir))


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in the source to detect renamed or added ones."""
    return downloads.schema_drift(read_input(spark, data_dir, "source_pages"))


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paginated download with the record count reported by the source."""
    return downloads.download_completeness(read_input(spark, data_dir, "source_pages"))


def namesake_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate hospital names that cause views and measures to merge multiple providers."""
    return coverage.namesake_hospitals(Star.read(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a hospital reported no data for a measure."""
    return coverage.reporting_gaps(Star.read(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from period end to fact load, by category and year."""
    return coverage.reporting_delays(Star.read(spark, data_dir))


def screen_delivered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return incoming scores that are invalid or outliers for their measure."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    scores.screen_scores(warehouse, read_input(spark, data_dir, "complications_deaths"))
    quarantined_df = coerce_numbers(
        scores.quarantined_scores_table(warehouse).read(), ["score"]
    )
    output_cols = ["provider_id", "measure_id", "start_date", "fetched_at", "score"]
    return quarantined_df.select(*output_cols, "lower_limit", "upper_limit", "reason")


def reconcile_delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose scores conflict across JSON pages, CSVs, the feed and stored facts."""
    dataset = "complications_deaths"
    pages_df = pages.read_pages(spark, input_path(data_dir, "source_pages"), dataset)
    json_df = pages.build_raw_rows(
        pages.parse_pages(pages_df), expected_fields(dataset)
    )
    csv_df = csv_lines.parse_lines(read_input(spark, data_dir, "quality_csv_lines"))
    results_by_source = {
        "json": parse_results(pages.with_lowercase_names(json_df)),
        "csv": parse_results(csv_lines.get_valid_records(csv_df)),
        "feed": parse_results(read_input(spark, data_dir, dataset)),
    }
    return scores.find_conflicting_scores(results_by_source, Star.read(spark, data_dir))
