"""The warehouse: a root directory containing the ``raw`` and ``analytics`` namespaces."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar import schemas
from wardstar.folders import Folder
from wardstar.functions.dates import DEFAULT_CALENDAR, Calendar
from wardstar.scratch import scratch_folder
from wardstar.sources.catalog import Namespace
from wardstar.sources.inputs import input_path
from wardstar.sources.table import TableLayout, Table

RAW = "raw"
ANALYTICS = "analytics"

HOSPITAL_BUCKETS = 16

# Facts are partitioned by the year of period_start; null dates go to partition 0.
STAR_LAYOUTS = {
    "dim_hospital": TableLayout(
        folder=lambda: F.pmod(F.xxhash64("provider_id"), F.lit(HOSPITAL_BUCKETS)),
        keys=("hospital_key",),
    ),
    "dim_diagnosis": TableLayout(keys=("diagnosis_key",)),
    "fact_encounters": TableLayout(
        folder=lambda: F.zeroifnull(F.year("period_start")),
        order=("period_start", "encounter_key"),
        keys=("encounter_key", "hospital_key", "diagnosis_key"),
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the warehouse tables. All state is stored under ``root``.

    Attributes:
        root: The root directory, on storage shared by all executors.
        calendar: The years that the date dimension and the reports cover.
        catalog_prefix: Prefix for namespace names in the session catalog, to avoid collisions
            between warehouses.
        seeds: Paths to existing Parquet data that initializes tables, keyed by table name.
    """

    spark: SparkSession
    root: str
    calendar: Calendar = DEFAULT_CALENDAR
    catalog_prefix: str = ""
    seeds: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def sandbox(
        cls,
        spark: SparkSession,
        data_dir: str | None = None,
        tables: Iterable[str] = tuple(schemas.STAR_TABLES),
    ) -> "Warehouse":
        """Create a temporary warehouse for running a job without modifying its inputs.

        It is seeded with ``tables`` from ``data_dir``, or starts empty if no directory is given.
        """
        seeds = (
            {name: input_path(data_dir, name) for name in tables} if data_dir else {}
        )
        prefix = f"sandbox_{uuid4().hex[:12]}_"
        return cls(spark, scratch_folder(spark), catalog_prefix=prefix, seeds=seeds)

    def namespace(self, name: str) -> Namespace:
        return Namespace(self.spark, f"{self.root}/{name}", self.catalog_prefix + name)

    def raw(
        self,
        name: str,
        schema: StructType | None = None,
        layout: TableLayout = TableLayout(),
    ) -> Table:
        """Return a raw table of ingested or rejected rows."""
        return Table(self.namespace(RAW), name, schema, self.seeds.get(name), layout)

    def analytics(self, name: str, schema: StructType | None = None) -> Table:
        """Return a star schema table or a table derived from the star schema."""
        layout = STAR_LAYOUTS.get(name, TableLayout())
        return Table(
            self.namespace(ANALYTICS), name, schema, self.seeds.get(name), layout
        )

    @property
    def star_tables(self) -> dict[str, Table]:
        """The hospital and measure dimensions and the fact table, keyed by table name."""
        return {
            table.name: table for table in (self.hospitals, self.measures, self.facts)
        }

    @property
    def landing(self) -> Table:
        return self.raw("hospital_quality", schemas.HOSPITAL_QUALITY)

    @property
    def hospitals(self) -> Table:
        return self.analytics("dim_hospital", schemas.DIM_HOSPITAL)

    @property
    def measures(self) -> Table:
        return self.analytics("dim_diagnosis", schemas.DIM_DIAGNOSIS)

    @property
    def dates(self) -> Table:
        return self.analytics("dim_date", schemas.DIM_DATE)

    @property
    def facts(self) -> Table:
        return self.analytics("fact_encounters", schemas.FACT_ENCOUNTERS)

    def create_namespaces(self) -> None:
        """Create both namespaces in the session catalog if they don't exist."""
        for name in (RAW, ANALYTICS):
            self.namespace(name).create()

    def unused_paths(self) -> list[str]:
        """Return paths superseded or orphaned by earlier runs, for a retention job to delete."""
        tables = (
            Table(namespace, name)
            for namespace in map(self.namespace, (RAW, ANALYTICS))
            for name in Folder(self.spark, namespace.path).names()
        )
        return [path for table in tables for path in table.unused_paths()]

    def highest_key(self, key: str) -> int:
        """Return a surrogate key's high-water mark across the star schema, at least 0.

        The fact table is included so that an orphaned fact's foreign key is never reused for a
        new dimension row.
        """
        max_key = 0
        for table in self.star_tables.values():
            if key in table.layout.keys:
                max_key = table.highest(key, at_least=max_key)
        return max_key
