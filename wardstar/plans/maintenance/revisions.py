"""Update and delete existing facts, which the insert-only load never does.

Each job first computes its changes from a few fact columns and writes them to a change table.
Only the files that contain a changed fact are then rewritten.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.clinical import indicator_columns
from wardstar.functions.parsing import is_finite, all_not_null
from wardstar.operators.joins import lookup_join, filter_by_batch_ranges
from wardstar.operators.sizing import fits_broadcast
from wardstar.operators.winners import (
    first_per_key,
    desc_number_key,
    desc_timestamp_key,
)
from wardstar.plans.loading.facts import (
    FACT_GRAIN,
    RESULT_KEY,
    parse_results,
    with_dimension_keys,
)
from wardstar.plans.star import Star
from wardstar.scratch import materialize, scratch_scope
from wardstar.sources.table import FILE_COLUMN, source_file_column
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Facts that match on these columns are duplicates.
DEDUP_KEY = (*FACT_GRAIN, "period_end", "score", "sample_size")


def filter_valid_stay_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a complete result key and a finite, positive length of stay."""
    los_days = F.col("los_days")
    return reports.where(
        is_finite(los_days) & (los_days > 0) & all_not_null(*RESULT_KEY)
    )


def filter_valid_scores(delivered: DataFrame) -> DataFrame:
    """Return non-null scores that have a complete result key, with their fetch timestamps."""
    scores = parse_results(delivered).where(all_not_null(*RESULT_KEY, "score"))
    return scores.select(*RESULT_KEY, "score", "fetched_at")


@scratch_scope()
def enrich_length_of_stay(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Set each fact's length of stay from its latest valid report. Return the updated facts."""
    order_by = [desc_timestamp_key("reported_at"), desc_number_key("los_days")]
    latest = first_per_key(filter_valid_stay_reports(reports), RESULT_KEY, order_by)
    matched = _join_revisions_to_facts(
        warehouse, latest.drop("reported_at"), "avg_los_days"
    )
    changes = matched.where(~F.equal_null("stored_value", "los_days")).select(
        "encounter_key",
        *RESULT_KEY,
        F.col("stored_value").alias("old_los_days"),
        F.col("los_days").alias("avg_los_days"),
        FILE_COLUMN,
    )
    return _update_facts(warehouse, "stay_changes", changes, ["avg_los_days"])


@scratch_scope()
def apply_score_corrections(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Update facts whose score differs from the latest source score. Return the updated facts."""
    order_by = [desc_timestamp_key("fetched_at"), desc_number_key("score")]
    latest = first_per_key(filter_valid_scores(delivered), RESULT_KEY, order_by)
    matched = _join_revisions_to_facts(warehouse, latest.drop("fetched_at"), "score")
    indicators = indicator_columns(F.col("score"))
    changes = matched.where(~F.equal_null("stored_value", "score")).select(
        "encounter_key",
        *RESULT_KEY,
        F.col("stored_value").alias("old_score"),
        "score",
        *(value.alias(name) for name, value in indicators.items()),
        FILE_COLUMN,
    )
    return _update_facts(warehouse, "score_changes", changes, ["score", *indicators])


@scratch_scope()
def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts, keeping the earliest-loaded row per key. Return the removed facts."""
    facts = warehouse.facts.read().select(
        "encounter_key", *DEDUP_KEY, "loaded_at", source_file_column()
    )
    first_loaded_key = F.min_by("encounter_key", F.struct("loaded_at", "encounter_key"))
    duplicates = materialize(
        facts.groupBy(*DEDUP_KEY)
        .agg(first_loaded_key.alias("kept_key"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    to_delete = (
        lookup_join(
            facts, duplicates, DEDUP_KEY, null_safe=True, spread_by=["encounter_key"]
        )
        .where(F.col("encounter_key") != F.col("kept_key"))
        .select("encounter_key", *FACT_GRAIN, "kept_key", FILE_COLUMN)
    )
    return _revise_facts(
        warehouse, "removed_facts", to_delete, lambda df: df.where(F.isnull("change"))
    )


def _join_revisions_to_facts(
    warehouse: Warehouse, revisions: DataFrame, column: str
) -> DataFrame:
    """Join revisions to facts on the fact grain, aliasing ``column`` as ``stored_value``."""
    keyed_revisions = materialize(with_dimension_keys(revisions, Star.of(warehouse)))
    facts = warehouse.facts.read_near(keyed_revisions).select(
        "encounter_key",
        *FACT_GRAIN,
        F.col(column).alias("stored_value"),
        source_file_column(),
    )
    facts = filter_by_batch_ranges(facts, keyed_revisions.select("period_start"))
    return lookup_join(facts, keyed_revisions, FACT_GRAIN, spread_by=["encounter_key"])


def _update_facts(
    warehouse: Warehouse, name: str, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    def apply_updates(df: DataFrame) -> DataFrame:
        values = F.when(F.isnull("change"), F.struct(*columns)).otherwise(
            F.struct(*(f"change.{column}" for column in columns))
        )
        return df.withColumns({column: values[column] for column in columns})

    return _revise_facts(warehouse, name, changes, apply_updates)


def _revise_facts(
    warehouse: Warehouse,
    name: str,
    changes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    change_table = warehouse.analytics(name, changes.schema)
    change_count = change_table.replace(changes)
    staged = change_table.read()
    warehouse.facts.revise(
        staged, lambda facts: transform(_join_changes(warehouse, facts, staged))
    )
    log.info("%s: %d facts", change_table.name, change_count)
    return staged.drop(FILE_COLUMN)


def _join_changes(
    warehouse: Warehouse, facts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Attach each fact's row of ``changes`` as a nullable ``change`` struct, keeping period order.

    Changes too large to broadcast are unioned and sorted with the facts, because a shuffle join
    would break the clustering.
    """
    sort_keys = warehouse.facts.layout.order
    packed = changes.select(
        *sort_keys, F.struct(*changes.drop(FILE_COLUMN).columns).alias("change")
    )
    if fits_broadcast(changes):
        return facts.join(
            F.broadcast(packed.drop("period_start")), "encounter_key", "left"
        )
    combined = warehouse.facts.clustered(
        facts.unionByName(packed, allowMissingColumns=True)
    )
    change_first_window = Window.partitionBy(*sort_keys).orderBy("is_fact")
    flagged = combined.withColumn("is_fact", F.isnull("change"))
    return flagged.withColumn(
        "change", F.lag("change").over(change_first_window)
    ).where("is_fact")
