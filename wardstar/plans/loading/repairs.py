"""Reprocess quarantined results whose ids are wrong only in padding, case or leading zeros."""

import logging
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_timestamp_literal
from wardstar.functions.parsing import is_missing_marker, all_not_null
from wardstar.operators.joins import lookup_join, anti_join_aggregate, with_stored_flag
from wardstar.plans.loading import facts
from wardstar.plans.star import Star
from wardstar.scratch import materialize, scratch_scope
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRYABLE_REASONS = ("unknown_provider", "unknown_measure")


def normalize_id(name: str) -> Column:
    """Trim spaces, uppercase ASCII letters and strip leading zeros from an id column."""
    return F.ltrim(
        F.translate(F.trim(name), ascii_lowercase, ascii_uppercase), F.lit("0")
    )


def find_repairable_ids(
    results: DataFrame, dimension: DataFrame, name: str
) -> DataFrame:
    """Return unknown ids matching exactly one ``stored_id`` once normalized, with row ``count``."""
    id_counts = results.where(~is_missing_marker(F.col(name))).groupBy(name).count()
    unmatched_ids = anti_join_aggregate(id_counts, dimension, [name]).withColumn(
        "plain", normalize_id(name)
    )
    unambiguous_ids = (
        dimension.groupBy(normalize_id(name).alias("plain"))
        .agg(F.min(name).alias("stored_id"), F.count("*").alias("candidates"))
        .where((F.col("candidates") == 1) & (F.col("plain") != ""))
    )
    return unmatched_ids.join(unambiguous_ids, "plain").select(
        name, "stored_id", "count"
    )


@scratch_scope()
def load_repaired_results(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Retry quarantined results with unknown ids. Run this after the load that rejected them.

    Recovered rows are removed from the quarantine. Returns their facts, read back from the table,
    with the original source ids. Each quarantine version is loaded only once, so a failure between
    the fact append and the quarantine overwrite creates no duplicates.
    """
    quarantine = facts.quarantine_table(warehouse)
    batch = f"repairs#{quarantine.contents().number}"
    quarantined = quarantine.read()
    is_retryable = F.col("reason").isin(*RETRYABLE_REASONS)
    # If the batch is already committed, a restart resumes from the staged rows. Otherwise it
    # re-evaluates them, since another load may have used their keys or loaded the same periods.
    staging_table = warehouse.raw("retried_results")
    if not warehouse.facts.has_batch(batch):
        staging_table.replace(
            _evaluate_quarantined_rows(
                warehouse, quarantined.where(is_retryable), run_time
            )
        )
    retried = staging_table.read()
    recovered = retried.where("loads")
    recovered_count = warehouse.facts.append(
        warehouse.facts.clustered(recovered), batch
    )
    quarantine.replace(
        quarantined.where(~is_retryable).union(
            retried.where("NOT loads").select("held.*")
        )
    )
    log.info("%s: %d facts recovered", quarantine.name, recovered_count)

    source_ids = (
        F.col("held")[name].alias(f"delivered_{name}")
        for name in ("provider_id", "measure_id")
    )
    inserted_facts = warehouse.facts.read_batch(batch)
    return recovered.select("encounter_key", *source_ids).join(
        inserted_facts, "encounter_key"
    )


def _evaluate_quarantined_rows(
    warehouse: Warehouse, quarantined: DataFrame, run_time: datetime
) -> DataFrame:
    """Repair ids and build a candidate fact for each quarantined row.

    The ``held`` struct preserves the original row, and ``loads`` flags whether it can be loaded.
    """
    star = Star.of(warehouse)
    repaired = quarantined.withColumn("held", F.struct(*quarantined.columns))
    for id_column, dimension in (
        ("provider_id", star.hospitals),
        ("measure_id", star.measures),
    ):
        id_mapping = materialize(
            find_repairable_ids(quarantined, dimension, id_column).drop("count")
        )
        repaired = lookup_join(repaired, id_mapping, [id_column], "left")
        repaired = repaired.withColumn(
            id_column, F.coalesce("stored_id", id_column)
        ).drop("stored_id")
    keyed_results = facts.with_dimension_keys(
        facts.parse_results(repaired), star, "left"
    )
    keyed_results, existing_facts = facts.get_results_and_existing_facts(
        keyed_results, warehouse.facts
    )
    is_loadable = all_not_null("hospital_key", "diagnosis_key", "score") & F.isnull(
        "is_stored"
    )
    flagged = with_stored_flag(
        keyed_results, existing_facts, facts.FACT_GRAIN, "is_stored"
    )
    fact_rows = facts.build_fact_rows(
        flagged.withColumn("loads", is_loadable),
        utc_timestamp_literal(run_time),
        "held",
        "loads",
    )
    return facts.with_encounter_keys(warehouse, fact_rows)
