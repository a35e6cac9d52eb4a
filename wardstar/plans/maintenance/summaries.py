"""Aggregate tables that are updated incrementally per batch, without rescanning history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup_join
from wardstar.operators.sizing import fits_broadcast
from wardstar.operators.totals import mean, roll_up_totals, total
from wardstar.plans.star import Star
from wardstar.scratch import materialize, scratch_scope
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

_QUARTER_KEYS = ("provider_id", "year", "quarter")


@scratch_scope()
def fold_in(table: Table, totals: DataFrame, by: Sequence[str], batch: str) -> bool:
    """Merge a batch's totals into an aggregate table, unless the batch was already applied.

    The new totals and the batch name are committed atomically, so a failure cannot cause double
    counting. Return whether the table changed.
    """
    if table.has_batch(batch):
        return False
    table.replace(
        _merge_totals(table.read(), totals, by) if table.exists() else totals, batch
    )
    return True


def _merge_totals(
    existing: DataFrame, totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum existing and new totals. For a small batch, avoid shuffling the unaffected groups."""
    if not fits_broadcast(existing):
        totals = materialize(totals)
        if fits_broadcast(totals.select(*by)):
            matched, unmatched = (
                lookup_join(existing, totals.select(*by), by, how, null_safe=True)
                for how in ("left_semi", "left_anti")
            )
            return unmatched.unionByName(
                roll_up_totals(matched.unionByName(totals), by)
            )
    return roll_up_totals(existing.unionByName(totals), by)


def merge_into_volume_summary(
    warehouse: Warehouse, new_facts: Star, batch: str
) -> bool:
    """Merge a named batch of facts, including late arrivals, into the quarterly volume summary."""
    quarterly = new_facts.dated().deriving(
        quarter=((F.col("month") + 2) / 3).cast("int")
    )
    totals = quarterly.hospital_totals(_QUARTER_KEYS, "encounter_volume", "score").drop(
        "hospital_key"
    )
    return fold_in(warehouse.analytics("volume_summary"), totals, _QUARTER_KEYS, batch)


def read_volume_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored fact count, encounters and mean score per provider and calendar quarter."""
    totals = warehouse.analytics("volume_summary").read()
    return totals.select(
        *_QUARTER_KEYS,
        "fact_count",
        total("encounter_volume").alias("total_encounters"),
        mean("score").alias("avg_quality_score"),
    )
