"""Streaming updates to the raw tables, hospital dimension and fact table between daily loads."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardstar.functions.dates import utc_timestamp_literal, utc_now
from wardstar.operators.joins import filter_new_rows
from wardstar.operators.winners import first_per_key, smallest
from wardstar.plans.loading import dimensions, facts
from wardstar.plans.star import Star
from wardstar.schemas import DATASETS, HOSPITAL_GENERAL, expected_fields
from wardstar.scratch import materialize
from wardstar.session import run_concurrently
from wardstar.sources import pages
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse
from wardstar.streaming.result_table import ResultTable
from wardstar.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_job


def _load_time(run_time: datetime | None) -> Column:
    return utc_timestamp_literal(run_time or utc_now())


def stream_raw_table(warehouse: Warehouse, dataset: str) -> Table:
    """Return a dataset's append-only raw table, separate from the one overwritten daily."""
    schema = pages.raw_schema(_stream_fields(dataset))
    return warehouse.raw(f"{dataset.upper()}_ARRIVED", schema)


def _stream_fields(dataset: str) -> list[str]:
    """Return the expected fields plus a map column for extras, as a stream's schema is fixed."""
    return [*expected_fields(dataset), pages.OTHER_FIELDS]


def stream_rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of pages rejected during streaming ingestion."""
    return warehouse.raw("ARRIVED_REJECTS", pages.REJECTED_PAGES)


def start_page_ingest(
    warehouse: Warehouse, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each valid page's cleaned records to its dataset's table; quarantine invalid pages."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        parsed_df = materialize(pages.parse_pages(batch_df))
        append_tasks = [
            partial(
                stream_rejects_table(warehouse).append,
                pages.rejected_pages(parsed_df),
                batch,
            )
        ]
        for dataset in DATASETS:
            dataset_pages_df = parsed_df.where(F.col("dataset") == dataset)
            raw_df = pages.build_raw_rows(dataset_pages_df, _stream_fields(dataset))
            append_tasks.append(
                partial(stream_raw_table(warehouse, dataset).append, raw_df, batch)
            )
        run_concurrently(warehouse.spark, append_tasks)

    stream_rejects_table(warehouse).create()
    for dataset in DATASETS:
        stream_raw_table(warehouse, dataset).create()
    return start_job(warehouse, "page_ingest", stream_df, process_batch, trigger)


def _latest_hospital_records(warehouse: Warehouse) -> ResultTable:
    schema = StructType(
        [field for field in HOSPITAL_GENERAL if field.name != "phone_number"]
    )
    return ResultTable(warehouse, "newest_hospital_records", schema, ["provider_id"])


def start_hospital_upsert(
    warehouse: Warehouse,
    stream_df: DataFrame,
    run_time: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert incoming hospital records into the dimension.

    The streaming state holds each provider's latest record, and only that record is merged, so a
    late-arriving record can't overwrite a newer one. Rows are timestamped with ``run_time``, which
    defaults to the batch's processing time.
    """
    latest_df = dimensions.get_latest_hospital_records(
        dimensions.clean_hospital_records(stream_df),
        tie_break=[*dimensions.TRACKED_ATTRIBUTES, *dimensions.UNTRACKED_ATTRIBUTES],
    )

    def process_batch(updates_df: DataFrame, batch: str) -> None:
        records_df = _latest_hospital_records(warehouse).upsert(updates_df, batch)
        hospitals_df = dimensions.build_hospital_rows(records_df, _load_time(run_time))
        dimensions.upsert_hospitals(warehouse, hospitals_df, batch)

    warehouse.hospitals.create()
    return start_job(warehouse, "hospital_upsert", latest_df, process_batch, trigger)


def get_hospital_freshness(warehouse: Warehouse) -> DataFrame:
    """Return each hospital's tracked attributes and its latest streamed record's fetch time."""
    records_df = _latest_hospital_records(warehouse).read()
    last_fetched_df = records_df.select(
        "provider_id", F.col("fetched_at").alias("last_fetched_at")
    )
    attribute_cols = [
        "hospital_name",
        "state",
        "region",
        "hospital_type",
        "hospital_ownership",
    ]
    hospitals_df = warehouse.hospitals.read().join(
        last_fetched_df, "provider_id", "left"
    )
    return hospitals_df.select(
        "hospital_key", "provider_id", *attribute_cols, "last_fetched_at"
    )


def start_fact_load(
    warehouse: Warehouse,
    stream_df: DataFrame,
    run_time: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append incoming results as facts, at most one per hospital, measure and period start.

    Each batch is deduplicated against the fact table itself, so the stream is stateless.
    """
    dedup_order = [
        F.col("fetched_at"),
        *map(smallest, ("score", "sample_size", "period_end")),
    ]

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        star = Star.of(warehouse)
        results_df = facts.loadable_results(batch_df, star, "fetched_at")
        results_df = results_df.drop("provider_id", "measure_id")
        deduped_df = first_per_key(results_df, facts.FACT_GRAIN, dedup_order)
        deduped_df, existing_df = facts.get_results_and_existing_facts(
            deduped_df, warehouse.facts
        )
        new_df = filter_new_rows(
            deduped_df, existing_df, facts.FACT_GRAIN, null_safe=True
        )
        facts.append_facts(
            warehouse, facts.build_fact_rows(new_df, _load_time(run_time)), batch
        )

    warehouse.facts.create()
    return start_job(warehouse, "fact_load", stream_df, process_batch, trigger)
