"""Append source measure results to the fact table and quarantine rejected rows."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import indicator_flags, indicator_columns
from wardstar.functions.dates import to_date_key, utc_timestamp_literal
from wardstar.functions.parsing import all_not_null, whole_number
from wardstar.operators.cleaning import (
    coerce_dates,
    coerce_numbers,
    nullify_missing_markers,
)
from wardstar.operators.columns import with_pushdown_barrier, require_columns
from wardstar.operators.joins import lookup_join, filter_new_rows, with_stored_flag
from wardstar.operators.keys import with_surrogate_keys
from wardstar.operators.sizing import fits_broadcast
from wardstar.plans.loading.dimensions import LoadCounts
from wardstar.plans.star import Star
from wardstar.schemas import FACT_ENCOUNTERS
from wardstar.scratch import materialize, scratch_scope
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Natural key of a result in the source data.
RESULT_KEY = ("provider_id", "measure_id", "period_start")

# A result counts as already loaded if an existing fact matches it on these columns.
FACT_GRAIN = ("hospital_key", "diagnosis_key", "period_start")

# Columns required to reprocess a rejected result later.
QUARANTINED_COLUMNS = (
    "provider_id measure_id score sample start_date end_date fetched_at".split()
)


def parse_results(delivered: DataFrame) -> DataFrame:
    """Rename and cast source results to match the fact schema; other columns pass through.

    Numbers and dates may be strings or already typed. Unparseable values become null.
    """
    required_columns = [
        "provider_id",
        "measure_id",
        "score",
        "sample",
        "start_date",
        "end_date",
    ]
    require_columns(delivered, required_columns, "fact_encounters")
    results = nullify_missing_markers(delivered, ["provider_id", "measure_id"])
    results = coerce_numbers(results, ["score", "sample"])
    results = coerce_dates(results, ["start_date", "end_date"])
    results = with_pushdown_barrier(results, "score", "start_date")
    return results.withColumn(
        "sample", whole_number(F.col("sample"))
    ).withColumnsRenamed(
        {
            "sample": "sample_size",
            "start_date": "period_start",
            "end_date": "period_end",
        }
    )


def with_dimension_keys(
    results: DataFrame, star: Star, how: str = "inner"
) -> DataFrame:
    """Add dimension surrogate keys and measure indicator flags, matching on exact ids."""
    measures = star.measures.select("measure_id", "diagnosis_key", *indicator_flags())
    hospitals = star.hospitals.select("provider_id", "hospital_key")
    if not (fits_broadcast(measures) and fits_broadcast(hospitals)):
        # A non-broadcast lookup scans its input more than once, so materialize to avoid reparsing.
        results = materialize(results)
    results_with_measures = lookup_join(results, measures, ["measure_id"], how)
    return lookup_join(results_with_measures, hospitals, ["provider_id"], how)


def loadable_results(
    delivered: DataFrame, star: Star, *extra_columns: str
) -> DataFrame:
    """Return scored results with a known hospital and measure, ready for ``build_fact_rows``.

    The source ids and any ``extra_columns`` are preserved.
    """
    results = parse_results(delivered).where(all_not_null("score"))
    projected = results.select(
        *RESULT_KEY, "score", "sample_size", "period_end", *extra_columns
    )
    return with_dimension_keys(projected, star)


def derive_date_key(load_time: Column) -> Column:
    """Derive the date key from the period start, falling back to the load date."""
    return to_date_key(F.coalesce("period_start", load_time.cast("date")))


def encounter_volume() -> Column:
    """Use the sample size as the encounter volume, since the source has no separate count."""
    return F.col("sample_size").alias("encounter_volume")


def build_fact_rows(
    results: DataFrame, load_time: Column, *extra_columns: str
) -> DataFrame:
    """Convert keyed results to fact rows without ``encounter_key``, keeping ``extra_columns``."""
    return results.withColumns(
        {
            **indicator_columns(F.col("score")),
            "date_key": derive_date_key(load_time),
            "avg_los_days": F.lit(None).cast("double"),
            "encounter_volume": encounter_volume(),
            "loaded_at": load_time,
        }
    ).select(
        *(name for name in FACT_ENCOUNTERS.names if name != "encounter_key"),
        *extra_columns
    )


def get_results_and_existing_facts(
    results: DataFrame, fact_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the keyed results and the existing facts to compare them against.

    If the facts are too large to broadcast, prune them to the results' period start years.
    """
    existing_facts = fact_table.read()
    if fits_broadcast(existing_facts.select(*FACT_GRAIN)):
        return results, existing_facts
    results = materialize(results)
    return results, fact_table.read_near(results)


def with_encounter_keys(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Assign surrogate keys above the warehouse's ``encounter_key`` high-water mark."""
    return with_surrogate_keys(
        df, "encounter_key", warehouse.highest_key("encounter_key")
    )


def append_facts(
    warehouse: Warehouse, facts: DataFrame, batch: str | None = None
) -> LoadCounts:
    """Assign keys to ``build_fact_rows`` output and append it atomically, clustered by period."""
    keyed_facts = with_encounter_keys(warehouse, facts)
    inserted_count = warehouse.facts.append(
        warehouse.facts.clustered(keyed_facts), batch
    )
    log.info("%s: %d rows inserted", warehouse.facts.name, inserted_count)
    return LoadCounts(inserted_count)


@scratch_scope()
def load_facts(
    warehouse: Warehouse,
    delivered: DataFrame,
    run_time: datetime,
    match_undated: bool = False,
    batch: str | None = None,
) -> LoadCounts:
    """Append results that aren't in the fact table yet. The input itself is not deduplicated.

    Existing facts are never updated, even for a corrected score. A result with a null start date
    matches no existing fact and is appended on every run, unless ``match_undated`` is set.
    """
    warehouse.facts.create()
    star = Star.of(warehouse)
    candidates = loadable_results(delivered, star).drop("provider_id", "measure_id")
    candidates, existing_facts = get_results_and_existing_facts(
        candidates, warehouse.facts
    )
    new_results = filter_new_rows(
        candidates, existing_facts, FACT_GRAIN, null_safe=match_undated
    )
    return append_facts(
        warehouse, build_fact_rows(new_results, utc_timestamp_literal(run_time)), batch
    )


def find_rejected_results(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Return the source rows that ``load_facts`` would drop, with the first applicable reason."""
    star = Star.of(warehouse)
    results = parse_results(
        delivered.withColumn("delivered", F.struct(*QUARANTINED_COLUMNS))
    )
    keyed_results = with_dimension_keys(
        results.select("delivered", *RESULT_KEY, "score"), star, "left"
    )
    invalid_reason = (
        F.when(F.isnull("provider_id"), "no_provider_id")
        .when(F.isnull("hospital_key"), "unknown_provider")
        .when(F.isnull("measure_id"), "no_measure_id")
        .when(F.isnull("diagnosis_key"), "unknown_measure")
        .when(F.isnull("score"), "no_score")
    )
    validated = keyed_results.select(
        "delivered", *FACT_GRAIN, invalid_reason.alias("unusable")
    )
    validated, existing_facts = get_results_and_existing_facts(
        validated, warehouse.facts
    )
    flagged = with_stored_flag(validated, existing_facts, FACT_GRAIN, "is_stored")
    reason = F.coalesce("unusable", F.when(F.col("is_stored"), "already_loaded"))
    return flagged.select("delivered.*", reason.alias("reason")).where(
        all_not_null("reason")
    )


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of source rows rejected by the latest load, with their ``reason``."""
    return warehouse.raw("fact_load_rejects")


@scratch_scope()
def quarantine_rejects(warehouse: Warehouse, delivered: DataFrame) -> Table:
    """Overwrite the quarantine table with the rejected input rows. Run this before the load."""
    quarantine = quarantine_table(warehouse)
    rejected_count = quarantine.replace(find_rejected_results(warehouse, delivered))
    log.info("%s: %d rows set aside", quarantine.name, rejected_count)
    return quarantine
