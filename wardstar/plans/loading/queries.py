"""Run each load against a directory of input tables in an isolated sandbox warehouse.

Every function returns the resulting sandbox data. The input tables are never modified.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.loading import (
    csv_route,
    daily,
    dashboard_refresh,
    dimensions,
    facts,
    ingest,
    repairs,
    replay,
    restart_drill,
    rollback,
    star_schema,
    transform,
)
from wardstar.plans.reports import rollups, sql_access, trends, views
from wardstar.plans.star import Star
from wardstar.schemas import DATASETS, expected_fields
from wardstar.scratch import scratch_folder
from wardstar.sources.inputs import input_path, read_input
from wardstar.sources.pages import read_pages
from wardstar.sources.warehouse import Warehouse

# Sandbox runs use a fixed timestamp so that their results are comparable.
RUN_TIME = datetime(2025, 12, 31, 6)

_IMMEDIATE_RETRY = daily.RetryPolicy(delay_seconds=0)


def _page_locations(data_dir: str) -> dict[str, str]:
    return dict.fromkeys(DATASETS, input_path(data_dir, "source_pages"))


def _read_source_datasets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in DATASETS]


def _copy_star_to_sandbox(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a fully initialized sandbox with a physical copy of the existing star schema."""
    warehouse = Warehouse.sandbox(spark)
    star_schema.create_star_schema(warehouse)
    star_schema.import_star(warehouse, Star.read(spark, data_dir))
    return warehouse


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema, import the existing data, rerun the setup, and list the tables."""
    warehouse = _copy_star_to_sandbox(spark, data_dir)
    star_schema.create_star_schema(warehouse)
    return star_schema.build_table_inventory(warehouse)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the date dimension, and return the fact count for each date."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["fact_encounters"])
    star_schema.fill_calendar(warehouse)
    return star_schema.count_facts_per_day(
        warehouse.dates.read(), warehouse.facts.read()
    )


def _ingest_single_dataset(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    warehouse = Warehouse.sandbox(spark)
    landed_pages = read_pages(spark, input_path(data_dir, "source_pages"), dataset)
    ingest.ingest_pages(
        warehouse, dataset, landed_pages, fields=expected_fields(dataset)
    )
    return ingest.read_ingested_rows(warehouse, dataset).drop("fetched_at")


def ingest_hospital_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed hospital pages, and return the raw table's expected fields."""
    return _ingest_single_dataset(spark, data_dir, "hospital_general")


def ingest_complications_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed measure result pages, and return the raw table's expected fields."""
    return _ingest_single_dataset(spark, data_dir, "complications_deaths")


def ingest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every dataset twice, overwriting the first run, and return the ingest report."""
    warehouse = Warehouse.sandbox(spark)
    ingest.ingest_datasets(warehouse, _page_locations(data_dir))
    ingest_results = ingest.ingest_datasets(warehouse, _page_locations(data_dir))
    return ingest.build_ingest_report(warehouse, ingest_results)


def load_hospital_quality_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines, and return the typed landing table."""
    warehouse = Warehouse.sandbox(spark)
    csv_route.land_csv(
        warehouse, read_input(spark, data_dir, "quality_csv_lines"), RUN_TIME
    )
    return warehouse.landing.read()


def merge_dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source hospitals, and return the dimension."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["dim_hospital"])
    dimensions.merge_hospitals(
        warehouse, read_input(spark, data_dir, "hospital_general"), RUN_TIME
    )
    return warehouse.hospitals.read()


def merge_dim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and insert new measures, and return the dimension."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["dim_diagnosis"])
    results = read_input(spark, data_dir, "complications_deaths")
    dimensions.merge_measures(warehouse, results, RUN_TIME)
    return warehouse.measures.read()


def load_fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source results against the existing dimensions, and return the new facts."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    results = read_input(spark, data_dir, "complications_deaths")
    facts.load_facts(warehouse, results, RUN_TIME, batch="delivery")
    return warehouse.facts.read_batch("delivery")


def fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the source results that the fact load rejects, and return them with reasons."""
    results = read_input(spark, data_dir, "complications_deaths")
    quarantine = facts.quarantine_rejects(Warehouse.sandbox(spark, data_dir), results)
    return quarantine.read().drop("sample", "end_date")


def transform_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both dimensions, load the facts against them, and report each step."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    steps = transform.transform_star(
        warehouse, *_read_source_datasets(spark, data_dir), RUN_TIME
    )
    return transform.build_transform_report(warehouse, steps)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the landed pages, and return its run report."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    run = daily.run_daily_refresh(
        warehouse, _page_locations(data_dir), RUN_TIME, _IMMEDIATE_RETRY
    )
    return daily.build_run_report(warehouse, run)


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the daily job mid-load, restart and rerun it, and count the facts per hospital."""
    warehouse = _copy_star_to_sandbox(spark, data_dir)
    locations = _page_locations(data_dir)
    return restart_drill.run_restart_drill(
        warehouse, locations, RUN_TIME, _IMMEDIATE_RETRY
    )


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill several days of source data, and return the load counts for each day."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return replay.replay_daily_loads(warehouse, *_read_source_datasets(spark, data_dir))


def first_load_readmission_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source data into an empty star schema, and report yearly readmissions by state."""
    warehouse = Warehouse.sandbox(spark)
    star_schema.create_star_schema(warehouse)
    transform.transform_star(
        warehouse, *_read_source_datasets(spark, data_dir), RUN_TIME
    )
    return trends.readmission_yoy_by_state(Star.of(warehouse))


def csv_to_star_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV into an empty star schema, and report KPIs by region, category and year."""
    warehouse = Warehouse.sandbox(spark)
    lines = read_input(spark, data_dir, "quality_csv_lines")
    csv_route.load_star_from_csv(warehouse, lines, RUN_TIME)
    return rollups.category_kpis(Star.of(warehouse))


def load_repaired_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results, retry quarantined rows with repaired ids, and return recovered facts."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    results = read_input(spark, data_dir, "complications_deaths")
    facts.quarantine_rejects(warehouse, results)
    facts.load_facts(warehouse, results, RUN_TIME)
    return repairs.load_repaired_results(warehouse, RUN_TIME)


def roll_back_load(
    spark: SparkSession, data_dir: str, day: date = date(2025, 12, 27)
) -> DataFrame:
    """Replay the daily loads, roll back one day, and report the outcome for each dimension row."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    replay.replay_daily_loads(
        warehouse, *_read_source_datasets(spark, data_dir), undoable=True
    )
    return rollback.roll_back_load(warehouse, day)


def refresh_dashboard_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard import before and after the daily job, and report the changes."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    destination = f"{scratch_folder(spark)}/import"
    _, changes = dashboard_refresh.refresh_dashboard_import(
        warehouse, _page_locations(data_dir), RUN_TIME, destination, _IMMEDIATE_RETRY
    )
    return changes


def query_stored_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the views and load the facts, then reopen the warehouse by path to query the views."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    star_schema.create_star_schema(warehouse)
    views.refresh_kpi_views(warehouse)
    facts.load_facts(
        warehouse, read_input(spark, data_dir, "complications_deaths"), RUN_TIME
    )
    reopened = Warehouse(
        spark, warehouse.root, catalog_prefix=f"later_{warehouse.catalog_prefix}"
    )
    return sql_access.run_sql(reopened, sql_access.STATE_OVERVIEW)
