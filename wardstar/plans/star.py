"""The star schema used by reports: facts, hospitals and measures, with filters and aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    month_from_key,
    year_from_key,
)
from wardstar.operators.joins import lookup_join
from wardstar.operators.sizing import fits_broadcast
from wardstar.operators.totals import roll_up_totals, aggregate_totals
from wardstar.scratch import materialize
from wardstar.sources.inputs import read_input
from wardstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Star:
    """The fact table, the hospital and measure dimensions, and the calendar.

    Filters return a new ``Star``, so any report can run with any filter::

        headline_kpis(star.visible_to(grants, "ana").where(F.col("sample_size") >= 25))

    A report includes a fact only if it has a matching row in every dimension the report joins.
    """

    facts: DataFrame
    hospitals: DataFrame
    measures: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema from a directory of input tables."""
        table_names = ("fact_encounters", "dim_hospital", "dim_diagnosis")
        return cls(*(read_input(spark, data_dir, name) for name in table_names))

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Star":
        """Read the star schema from a warehouse's current tables."""
        tables = (warehouse.facts, warehouse.hospitals, warehouse.measures)
        return cls(*(table.read() for table in tables), warehouse.calendar)

    @property
    def spark(self) -> SparkSession:
        return self.facts.sparkSession

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The three DataFrames, keyed by table name."""
        return {
            "dim_hospital": self.hospitals,
            "dim_diagnosis": self.measures,
            "fact_encounters": self.facts,
        }

    def where(self, condition: Column) -> "Star":
        """Filter the facts by a condition."""
        return replace(self, facts=self.facts.where(condition))

    def having(self, column: str) -> "Star":
        """Filter to facts where ``column`` is not null."""
        return self.where(F.col(column).isNotNull())

    def deriving(self, **columns: Column) -> "Star":
        """Add derived columns to the facts."""
        return replace(self, facts=self.facts.withColumns(columns))

    def dated(self) -> "Star":
        """Filter to facts whose date is in the calendar, and add ``year`` and ``month``."""
        date_key = F.col("date_key")
        filtered_star = self.where(self.calendar.holds(date_key))
        return filtered_star.deriving(
            year=year_from_key(date_key), month=month_from_key(date_key)
        )

    def with_measures(self, *attributes: str) -> "Star":
        """Inner join the facts to the measure dimension, adding the given attributes."""
        return self._joined(self.measures, "diagnosis_key", attributes)

    def with_hospitals(self, *attributes: str) -> "Star":
        """Inner join the facts to the hospital dimension, adding the given attributes.

        This joins at the fact grain. For aggregates, ``totals`` shuffles far fewer rows.
        """
        return self._joined(self.hospitals, "hospital_key", attributes)

    def in_category(self, category: str) -> "Star":
        """Filter the measures and their facts to one category."""
        measures = self.measures.where(F.col("category") == category)
        return replace(self, measures=measures).with_measures()

    def visible_to(self, grants: DataFrame, login: str) -> "Star":
        """Filter the hospitals and their facts to the regions granted to a login.

        A login without grants sees no rows. This filters reports; it doesn't restrict file access.
        """
        regions = grants.where(F.col("user_login") == login).select("region").distinct()
        hospitals = lookup_join(self.hospitals, regions, ["region"], "left_semi")
        return replace(
            self, hospitals=hospitals.select(*self.hospitals.columns)
        ).with_hospitals()

    def of_providers(self, *provider_ids: str) -> "Star":
        """Filter the hospitals and their facts to the given provider IDs."""
        # Materialize so the planner sees how small the result is and filters facts during the scan.
        hospitals = materialize(
            self.hospitals.where(F.col("provider_id").isin(*provider_ids))
        )
        return replace(self, hospitals=hospitals).with_hospitals()

    def hospital_totals(
        self, group_cols: Sequence[str], *metric_cols: str
    ) -> DataFrame:
        """Aggregate totals by known hospital and ``group_cols`` (fact or hospital columns).

        Facts are aggregated before the dimension join, so a hospital that accounts for most of
        them contributes only a few rows and doesn't skew the join.
        """
        fact_cols = [name for name in group_cols if name in self.facts.columns]
        totals_df = aggregate_totals(
            self.facts, ["hospital_key", *fact_cols], metric_cols
        )
        return totals_df.join(self._hospital_attributes(group_cols), "hospital_key")

    def totals(self, group_cols: Sequence[str], *metric_cols: str) -> DataFrame:
        """Aggregate totals by ``group_cols`` across all known hospitals.

        With a dimension small enough to broadcast, this takes a single shuffle.
        """
        group_cols = list(dict.fromkeys(group_cols))
        hospitals = self._hospital_attributes(group_cols)
        if fits_broadcast(hospitals):
            return aggregate_totals(
                self.facts.join(F.broadcast(hospitals), "hospital_key"),
                group_cols,
                metric_cols,
            )
        return roll_up_totals(
            self.hospital_totals(group_cols, *metric_cols), group_cols
        )

    def _joined(
        self, dimension: DataFrame, join_key: str, attributes: Sequence[str]
    ) -> "Star":
        lookup_df = dimension.select(join_key, *attributes)
        facts = lookup_join(
            self.facts, lookup_df, [join_key], spread_by=["encounter_key"]
        )
        return replace(self, facts=facts)

    def _hospital_attributes(self, columns: Sequence[str]) -> DataFrame:
        attributes = [name for name in columns if name not in self.facts.columns]
        return self.hospitals.select("hospital_key", *attributes)
