"""Merge incoming hospital and measure records into their dimension tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardstar.functions.clinical import category_of, region_of
from wardstar.functions.dates import utc_timestamp_literal
from wardstar.functions.parsing import all_not_null
from wardstar.operators.cleaning import nullify_missing_markers
from wardstar.operators.columns import require_columns
from wardstar.operators.merge import MERGE_ACTION_COLUMN, INSERTED, UPDATED, upsert
from wardstar.operators.winners import first_per_key, desc_timestamp_key, smallest
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hospital attributes from the source, in the order used to break ties during deduplication.
HOSPITAL_ATTRIBUTES = (
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_name",
    "hospital_type",
    "hospital_ownership",
)

# Tracked attributes are overwritten on each load (SCD Type 1). The rest keep their initial values.
TRACKED_ATTRIBUTES = ("hospital_name", "state", "hospital_type", "hospital_ownership")
UNTRACKED_ATTRIBUTES = ("address", "city", "zip_code", "county_name")
OVERWRITTEN_COLUMNS = (*TRACKED_ATTRIBUTES, "region", "updated_at")


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a table load. A matched row counts as updated even if no value changed."""

    inserted: int
    updated: int = 0

    @property
    def affected(self) -> int:
        return self.inserted + self.updated


def clean_hospital_records(delivered: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean hospital records, keeping ``extra_columns`` and dropping rows with no provider ID."""
    required_columns = [
        "provider_id",
        *HOSPITAL_ATTRIBUTES,
        "fetched_at",
        *extra_columns,
    ]
    require_columns(delivered, required_columns, "dim_hospital")
    return nullify_missing_markers(delivered.select(*required_columns)).where(
        all_not_null("provider_id")
    )


def get_latest_hospital_records(
    records: DataFrame,
    per: Sequence[str] = ("provider_id",),
    tie_break: Sequence[str] = HOSPITAL_ATTRIBUTES,
) -> DataFrame:
    """Return the most recently fetched record per key, breaking ties deterministically by value."""
    return first_per_key(
        records, per, [desc_timestamp_key("fetched_at"), *map(smallest, tie_break)]
    )


def build_hospital_rows(records: DataFrame, load_time: Column) -> DataFrame:
    """Add the dimension's derived and default columns to hospital records."""
    return records.withColumns(
        {
            "region": region_of(F.col("state")),
            "is_active": F.lit(True),
            "created_at": load_time,
            "updated_at": load_time,
        }
    )


def upsert_hospitals(
    warehouse: Warehouse, rows: DataFrame, batch: str | None = None
) -> LoadCounts:
    """Upsert ``rows`` into the hospital dimension, rewriting only the affected partitions.

    ``rows`` is the output of ``build_hospital_rows``, with one row per provider.
    """
    table = warehouse.hospitals
    return _upsert_dimension(
        warehouse,
        table,
        rows,
        "provider_id",
        "hospital_key",
        OVERWRITTEN_COLUMNS,
        batch,
    )


def merge_hospitals(
    warehouse: Warehouse, delivered: DataFrame, run_time: datetime
) -> LoadCounts:
    """Upsert incoming hospitals. The dimension keeps no history, and providers are never deleted."""
    records = get_latest_hospital_records(clean_hospital_records(delivered))
    return upsert_hospitals(
        warehouse, build_hospital_rows(records, utc_timestamp_literal(run_time))
    )


def clean_measure_records(delivered: DataFrame) -> DataFrame:
    """Return cleaned records that have a ``measure_id``, whether or not they will load as facts."""
    require_columns(delivered, ["measure_id", "measure_name"], "dim_diagnosis")
    return nullify_missing_markers(delivered).where(all_not_null("measure_id"))


def build_measure_rows(measures: DataFrame, load_time: Column) -> DataFrame:
    """Add the dimension's derived and default columns to measure records."""
    return measures.withColumns(
        {
            "category": category_of(F.col("measure_name")),
            "sub_category": F.lit(None).cast("string"),
            "created_at": load_time,
        }
    )


def insert_measures(warehouse: Warehouse, rows: DataFrame) -> LoadCounts:
    """Insert the rows from ``build_measure_rows`` that aren't in the measure dimension yet."""
    return _upsert_dimension(
        warehouse, warehouse.measures, rows, "measure_id", "diagnosis_key", overwrite=()
    )


def merge_measures(
    warehouse: Warehouse, delivered: DataFrame, run_time: datetime
) -> LoadCounts:
    """Insert new measures, using the minimum name per ID. Existing measures are never updated."""
    # min() on strings needs a sort aggregate, so deduplicate first to keep the sort cheap.
    names = (
        clean_measure_records(delivered).select("measure_id", "measure_name").distinct()
    )
    measures = names.groupBy("measure_id").agg(
        F.min("measure_name").alias("measure_name")
    )
    return insert_measures(
        warehouse, build_measure_rows(measures, utc_timestamp_literal(run_time))
    )


def _upsert_dimension(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    natural_key: str,
    surrogate_key: str,
    overwrite: Sequence[str],
    batch: str | None = None,
) -> LoadCounts:
    if batch and table.has_batch(batch):
        return LoadCounts(0)
    table.create()
    max_key = warehouse.highest_key(surrogate_key)
    target = table.read_near(rows)
    merged = upsert(target, rows, natural_key, overwrite, surrogate_key, max_key)
    observation = Observation()
    metrics = [
        F.count_if(F.col(MERGE_ACTION_COLUMN) == action).alias(action)
        for action in (INSERTED, UPDATED)
    ]
    table.replace_files(
        target.inputFiles(), merged.observe(observation, *metrics), batch
    )
    counts = LoadCounts(observation.get[INSERTED], observation.get[UPDATED])
    log.info(
        "%s: %d rows inserted, %d updated", table.name, counts.inserted, counts.updated
    )
    return counts
