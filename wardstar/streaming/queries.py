"""Queries that run each streaming job in a sandbox warehouse until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans.loading.facts import FACT_GRAIN
from wardstar.plans.loading.queries import RUN_TIME
from wardstar.schemas import INPUT_TABLES
from wardstar.sources.inputs import input_path, read_input
from wardstar.sources.pages import with_lowercase_names
from wardstar.sources.warehouse import Warehouse
from wardstar.streaming import feed_quality, indicators, loads, stay_matching
from wardstar.streaming.runner import read_arrivals


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str = "complications_deaths"
) -> DataFrame:
    return read_arrivals(spark, input_path(data_dir, name), INPUT_TABLES[name])


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming pages and return the measure results with their page and position."""
    warehouse = Warehouse.sandbox(spark)
    stream_df = _read_input_stream(spark, data_dir, "source_pages")
    loads.start_page_ingest(warehouse, stream_df).awaitTermination()
    records_df = loads.stream_raw_table(warehouse, "complications_deaths").read()
    return with_lowercase_names(records_df).drop("footnote", "other_fields")


def stream_hospital_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming hospital records and return the hospitals with their last fetch time."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["dim_hospital"])
    stream_df = _read_input_stream(spark, data_dir, "hospital_general")
    loads.start_hospital_upsert(warehouse, stream_df, RUN_TIME).awaitTermination()
    return loads.get_hospital_freshness(warehouse)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming results to the fact table and return the appended rows."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    loads.start_fact_load(
        warehouse, _read_input_stream(spark, data_dir), RUN_TIME
    ).awaitTermination()
    existing_df = read_input(spark, data_dir, "fact_encounters")
    max_existing_key = existing_df.select(F.max("encounter_key")).first()[0] or 0
    appended_df = warehouse.facts.read().where(
        F.col("encounter_key") > max_existing_key
    )
    value_cols = ["date_key", "score", "sample_size", "period_end"]
    return appended_df.select("encounter_key", *FACT_GRAIN, *value_cols)


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live monthly KPIs by region and category."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    indicators.start_monthly_kpis(
        warehouse, _read_input_stream(spark, data_dir)
    ).awaitTermination()
    return indicators.monthly_kpis(warehouse)


def stream_cauti_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a live rolling three-month catheter-infection (CAUTI) index per hospital."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    indicators.start_rolling_cauti(
        warehouse, _read_input_stream(spark, data_dir)
    ).awaitTermination()
    return indicators.rolling_cauti(warehouse).read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of null keys, unknown providers and unparseable values in the feed."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    feed_quality.start_feed_quality(
        warehouse, _read_input_stream(spark, data_dir)
    ).awaitTermination()
    return feed_quality.feed_quality(warehouse)


def stream_los_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match measure results to length-of-stay reports from a separate stream."""
    warehouse = Warehouse.sandbox(spark)
    results = _read_input_stream(spark, data_dir)
    reports = _read_input_stream(spark, data_dir, "los_reports")
    stay_matching.start_stay_matching(warehouse, results, reports).awaitTermination()
    return stay_matching.stay_matches(warehouse).read()
