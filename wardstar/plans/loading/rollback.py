"""Roll back one day's load, such as one that failed the quality gate, using only stored data.

The dimensions keep no history, so before an undoable load a journal records the ids delivered on
each day and their previous values. Facts need no journal: a load is identified by its timestamp
and the key high-water mark that preceded it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_timestamp_literal
from wardstar.operators.columns import union_all
from wardstar.operators.joins import lookup_join
from wardstar.plans.loading import dimensions
from wardstar.scratch import materialize
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

_REPORT_COLUMNS = ("state", "region", "hospital_type", "hospital_ownership")


class _Dimension:
    """A dimension table and its journal. ``overwritten`` lists the columns its merge updates."""

    def __init__(
        self, table: Table, natural_key: str, label: str, overwritten: Sequence[str]
    ):
        self.table = table
        self.natural_key = natural_key
        self.label = label
        self.key = table.layout.keys[0]
        self.overwritten = overwritten
        self.journal = Table(table.namespace, f"{table.name}_journal")

    def record(self, daily_rows: DataFrame, load_no: int) -> None:
        """Journal the previous values (``before``) per id and ``load_date``; null for new ids."""
        values = F.struct(self.natural_key, *self.overwritten)
        stored = self.table.read().select(self.natural_key, values.alias("stored"))
        prev_values = F.lag(values).over(
            Window.partitionBy(self.natural_key).orderBy("load_date")
        )
        entries = daily_rows.join(stored, self.natural_key, "left").select(
            F.lit(load_no).alias("load_no"),
            "load_date",
            self.natural_key,
            F.coalesce(prev_values, "stored").alias("before"),
        )
        self.journal.append(entries)

    def outcomes(
        self, loads: DataFrame, load_date: date, facts: DataFrame
    ) -> DataFrame:
        """Return each row with its rollback ``outcome``, ``before`` image and ``facts_removed``."""
        entries = self.journal.read().where(F.col("load_date") >= load_date)
        is_target_date = F.col("load_date") == load_date
        history = (
            lookup_join(entries, loads, ["load_no", "load_date"])
            .groupBy(self.natural_key)
            .agg(
                F.max(F.when(is_target_date, F.col("loaded_at"))).alias("merged_at"),
                F.min_by("before", F.when(is_target_date, F.col("load_no"))).alias(
                    "before"
                ),
                F.bool_or(~is_target_date).alias("came_again"),
            )
        )
        fact_stats = facts.groupBy(self.key).agg(
            F.count_if("is_undone").alias("facts_removed"),
            F.bool_or(~F.col("is_undone")).alias("is_used"),
        )
        joined = self.table.read().join(history, self.natural_key, "left")
        joined = joined.join(fact_stats, self.key, "left")
        was_merged = F.isnotnull("merged_at")
        was_reloaded = F.col("came_again")
        if self.overwritten:
            # Use updated_at to detect later loads that were not journaled.
            was_reloaded |= F.col("updated_at") > F.col("merged_at")
        outcome = (
            F.when(
                was_merged & F.isnull("before") & (was_reloaded | F.col("is_used")),
                "retained",
            )
            .when(was_merged & F.isnull("before"), "removed")
            .when(
                was_merged & ~was_reloaded & F.lit(bool(self.overwritten)), "restored"
            )
            .otherwise("untouched")
        )
        return materialize(joined.withColumn("outcome", outcome))

    def undo(self, outcomes: DataFrame) -> None:
        if outcomes.where(F.col("outcome").isin("removed", "restored")).isEmpty():
            return
        is_restored = F.col("outcome") == "restored"
        restored_columns = {
            name: F.when(is_restored, F.col("before")[name]).otherwise(F.col(name))
            for name in self.overwritten
        }
        remaining = outcomes.where(F.col("outcome") != "removed").withColumns(
            restored_columns
        )
        self.table.replace(self.table.clustered(remaining))

    def report(self, outcomes: DataFrame, facts: DataFrame) -> DataFrame:
        final = self.table.read().drop(self.natural_key)
        fact_counts = facts.groupBy(self.key).agg(F.count("*").alias("facts_left"))
        row_outcomes = outcomes.select(
            self.key, self.natural_key, "outcome", "facts_removed"
        )
        null_col = F.lit(None).cast("string")
        return (
            row_outcomes.join(final, self.key, "left")
            .join(fact_counts, self.key, "left")
            .select(
                F.lit(self.table.name).alias("table_name"),
                F.col(self.natural_key).alias("natural_id"),
                "outcome",
                F.col(self.label).alias("name"),
                *(
                    name if name in final.columns else null_col.alias(name)
                    for name in _REPORT_COLUMNS
                ),
                *(
                    F.zeroifnull(name).alias(name)
                    for name in ("facts_removed", "facts_left")
                ),
            )
        )


def _dimensions(warehouse: Warehouse) -> list[_Dimension]:
    overwritten = dimensions.OVERWRITTEN_COLUMNS
    return [
        _Dimension(warehouse.hospitals, "provider_id", "hospital_name", overwritten),
        _Dimension(warehouse.measures, "measure_id", "measure_name", overwritten=()),
    ]


def undoable_loads_table(warehouse: Warehouse) -> Table:
    """Return the table of journaled loads not yet rolled back, listed by load date."""
    return warehouse.analytics("undoable_loads")


def record_load(warehouse: Warehouse, hospitals: DataFrame, results: DataFrame) -> None:
    """Journal a load of hospitals and results for rollback. Call this before merging any rows.

    Every row must have its ``load_date``, and that date's load timestamp as ``loaded_at``.
    """
    for table in warehouse.star_tables.values():
        table.create()
    loads_table = undoable_loads_table(warehouse)
    load_columns = ["load_date", "loaded_at"]
    load_no = loads_table.contents().number + 1
    records = dimensions.clean_hospital_records(hospitals, *load_columns)
    daily_latest = dimensions.get_latest_hospital_records(
        records, per=["provider_id", "load_date"]
    )
    hospital_dim, measure_dim = _dimensions(warehouse)
    hospital_dim.record(
        dimensions.build_hospital_rows(daily_latest, F.col("loaded_at")), load_no
    )
    measure_ids = dimensions.clean_measure_records(results).select(
        "measure_id", "load_date"
    )
    measure_dim.record(measure_ids.distinct(), load_no)
    max_key = F.lit(warehouse.highest_key("encounter_key")).cast("long")
    load_dates = (
        hospitals.select(*load_columns).union(results.select(*load_columns)).distinct()
    )
    loads_table.append(
        load_dates.withColumns({"load_no": F.lit(load_no), "above_key": max_key})
    )


def roll_back_load(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Roll back a date's journaled loads and return the ``outcome`` for every dimension row.

    That date's facts are deleted. A dimension row it inserted is ``removed``, or ``retained`` if
    its id was delivered on a later date or a remaining fact references it. A hospital it updated
    is ``restored`` unless a later date also updated it. Keys never change, and later loads are not
    replayed. The date is deleted from the undoable loads table last, so a failed rollback can be
    retried and repeating a successful one is a no-op.
    """
    loads = undoable_loads_table(warehouse).read()
    target_loads = (
        loads.where(F.col("load_date") == load_date)
        .select("loaded_at", "above_key")
        .collect()
    )
    should_delete = F.lit(False)
    for loaded_at, high_water_mark in target_loads:
        matches_load_time = F.col("loaded_at") == utc_timestamp_literal(loaded_at)
        should_delete |= matches_load_time & (F.col("encounter_key") > high_water_mark)
    flagged_facts = warehouse.facts.read().withColumn("is_undone", should_delete)
    outcomes = {
        dim: dim.outcomes(loads, load_date, flagged_facts)
        for dim in _dimensions(warehouse)
    }

    if target_loads:
        warehouse.facts.delete(should_delete)
        for dim, dim_outcomes in outcomes.items():
            dim.undo(dim_outcomes)
        undoable_loads_table(warehouse).delete(F.col("load_date") == load_date)
    remaining = warehouse.facts.read()
    return union_all(
        dim.report(dim_outcomes, remaining) for dim, dim_outcomes in outcomes.items()
    )
