"""Run individual load steps in isolation over full input tables.

When a load produces an unexpected row count, use these to find the step that changed or lost rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import region_of
from wardstar.functions.dates import (
    day_attributes,
    fiscal_period,
    utc_timestamp_literal,
)
from wardstar.functions.parsing import all_not_null
from wardstar.operators import cleaning
from wardstar.operators.joins import filter_new_rows, anti_join_aggregate
from wardstar.operators.keys import with_surrogate_keys
from wardstar.plans.loading import dimensions, facts
from wardstar.plans.loading.queries import RUN_TIME
from wardstar.plans.star import Star
from wardstar.schemas import expected_fields
from wardstar.sources import csv_lines, pages
from wardstar.sources.inputs import input_path, read_input
from wardstar.sources.warehouse import Warehouse


def _read_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hospital_general")


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "complications_deaths")


def _parse_results_with_raw_text(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    """Parse the results, keeping the raw value of each named column as ``<name>_text``."""
    raw_columns = {f"{name}_text": F.col(name) for name in names}
    return facts.parse_results(_read_results(spark, data_dir).withColumns(raw_columns))


def raw_hospital_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncleaned records from valid hospital pages, with their page id and position."""
    dataset = "hospital_general"
    landed_pages = pages.read_pages(
        spark, input_path(data_dir, "source_pages"), dataset
    )
    records = pages.explode_page_records(
        pages.parse_pages(landed_pages), expected_fields(dataset)
    )
    return pages.with_lowercase_names(records)


def typed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed CSV lines into typed records, each with its line id."""
    lines = read_input(spark, data_dir, "quality_csv_lines")
    return csv_lines.get_valid_records(csv_lines.parse_lines(lines))


def normalized_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source hospitals with column names normalized as in a raw table."""
    return cleaning.normalize_column_names(_read_hospitals(spark, data_dir))


def hospitals_with_normalized_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source hospitals with missing-value markers replaced by null."""
    return cleaning.nullify_missing_markers(_read_hospitals(spark, data_dir))


def numeric_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source results with score and sample cast to unrounded numbers."""
    return cleaning.coerce_numbers(_read_results(spark, data_dir), pages.NUMERIC_FIELDS)


def replaced_raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a sandbox copy of the source results with cleaned rows, and read it back."""
    table = Warehouse.sandbox(spark, data_dir, ["complications_deaths"]).raw(
        "complications_deaths"
    )
    cleaned = cleaning.nullify_missing_markers(table.read())
    table.replace(cleaning.coerce_numbers(cleaned, pages.NUMERIC_FIELDS))
    return table.read()


def hospital_records_with_provider_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge input: cleaned hospital records that have a provider id."""
    return dimensions.clean_hospital_records(_read_hospitals(spark, data_dir))


def distinct_hospital_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's distinct record versions, which are the candidates for the merge."""
    return (
        hospital_records_with_provider_id(spark, data_dir).drop("fetched_at").distinct()
    )


def state_region_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and region per source state code. Misspelled codes map to West."""
    records = hospital_records_with_provider_id(spark, data_dir)
    state_counts = records.groupBy("state").agg(F.count("*").alias("record_count"))
    return state_counts.withColumn("region", region_of(F.col("state")))


def hospital_rows_to_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest record, with its region and the dimension's default values."""
    latest_records = dimensions.get_latest_hospital_records(
        hospital_records_with_provider_id(spark, data_dir)
    )
    return dimensions.build_hospital_rows(
        latest_records, utc_timestamp_literal(RUN_TIME)
    ).drop("fetched_at")


def keys_for_new_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new provider a surrogate key that is unused across the star schema."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    providers = (
        hospital_records_with_provider_id(spark, data_dir)
        .select("provider_id")
        .distinct()
    )
    new_providers = anti_join_aggregate(
        providers, warehouse.hospitals.read(), ["provider_id"]
    )
    max_key = warehouse.highest_key("hospital_key")
    return with_surrogate_keys(new_providers, "hospital_key", max_key, ["provider_id"])


def measure_category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct source measure id and name, with the category derived from that name."""
    records = dimensions.clean_measure_records(_read_results(spark, data_dir))
    name_counts = records.groupBy("measure_id", "measure_name").agg(
        F.count("*").alias("result_count")
    )
    return dimensions.build_measure_rows(
        name_counts, utc_timestamp_literal(RUN_TIME)
    ).drop("created_at")


def parsed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's start and end dates, both raw and parsed."""
    results = _parse_results_with_raw_text(spark, data_dir, "start_date", "end_date")
    return results.select(
        "start_date_text", "end_date_text", "period_start", "period_end"
    )


def result_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's raw start date and derived date key."""
    date_key = facts.derive_date_key(utc_timestamp_literal(RUN_TIME)).alias("date_key")
    return _parse_results_with_raw_text(spark, data_dir, "start_date").select(
        "start_date_text", date_key
    )


def parsed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's raw score and sample alongside the parsed fact values."""
    results = _parse_results_with_raw_text(spark, data_dir, "score", "sample")
    volume = facts.encounter_volume()
    return results.select("score_text", "sample_text", "score", "sample_size", volume)


def keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored results that match both dimensions, with their surrogate keys."""
    results = facts.loadable_results(
        _read_results(spark, data_dir), Star.read(spark, data_dir)
    )
    return results.select("provider_id", "measure_id", *facts.FACT_GRAIN, "score")


def result_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the indicators for each loadable score. Length of stay is not reported, so is null."""
    results = facts.loadable_results(
        _read_results(spark, data_dir), Star.read(spark, data_dir)
    )
    fact_rows = facts.build_fact_rows(
        results, utc_timestamp_literal(RUN_TIME), "provider_id", "measure_id"
    )
    derived_columns = ["readmission_rate", "cauti_index", "avg_los_days"]
    return fact_rows.select("provider_id", "measure_id", "score", *derived_columns)


def new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed results that match no existing fact, which a load would append."""
    existing_facts = read_input(spark, data_dir, "fact_encounters")
    results = keyed_results(spark, data_dir)
    return filter_new_rows(results, existing_facts, facts.FACT_GRAIN).select(
        *results.columns
    )


def imported_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the existing facts to a new sandbox's fact table, and read them back."""
    table = Warehouse.sandbox(spark).facts
    table.append(read_input(spark, data_dir, "fact_encounters"))
    return table.read()


def result_counts_by_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source results per period start date, and add that date's calendar attributes."""
    dated_results = facts.parse_results(_read_results(spark, data_dir)).where(
        all_not_null("period_start")
    )
    daily_counts = dated_results.groupBy("period_start").agg(
        F.count("*").alias("result_count")
    )
    return daily_counts.select(*day_attributes(F.col("period_start")), "result_count")


def result_counts_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source results per fiscal quarter, to show which closed quarters a load will affect."""
    results = facts.parse_results(_read_results(spark, data_dir))
    by_quarter = results.groupBy(*fiscal_period(F.col("period_start")))
    return by_quarter.agg(F.count("*").alias("result_count"))
