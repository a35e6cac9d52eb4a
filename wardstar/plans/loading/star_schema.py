"""Set up a warehouse's namespaces, typed tables and date dimension."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.columns import union_all
from wardstar.plans.star import Star
from wardstar.session import run_concurrently
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def typed_tables(warehouse: Warehouse) -> list[Table]:
    """Return the landing table, the three dimension tables and the fact table."""
    return [
        warehouse.landing,
        warehouse.hospitals,
        warehouse.measures,
        warehouse.dates,
        warehouse.facts,
    ]


def create_star_schema(warehouse: Warehouse, replace: bool = False) -> None:
    """Create any missing namespaces and tables, and populate the date dimension.

    Safe to rerun: existing data is preserved unless ``replace`` is set, which recreates the tables.
    """
    warehouse.create_namespaces()
    for table in typed_tables(warehouse):
        table.create(replace)
        table.register()
    fill_calendar(warehouse)


def fill_calendar(warehouse: Warehouse) -> int:
    """Insert missing calendar dates into the date dimension and return the number inserted."""
    table = warehouse.dates
    dates = warehouse.calendar.dimension(warehouse.spark)
    if table.exists():
        dates = dates.join(table.read(), "date_key", "left_anti")
        if dates.isEmpty():
            return 0
    return table.append(dates)


def import_star(warehouse: Warehouse, star: Star) -> dict[str, int]:
    """Append an external star schema as is, preserving its keys. Return row counts by table."""
    tables = warehouse.star_tables
    append_tasks = [
        partial(tables[name].append, df) for name, df in star.tables.items()
    ]
    row_counts = dict(zip(star.tables, run_concurrently(warehouse.spark, append_tasks)))
    log.info("rows taken in: %s", row_counts)
    return row_counts


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return column and row counts for each typed table, read through the SQL catalog."""

    def describe_table(table: Table) -> DataFrame:
        namespace = table.namespace.name.removeprefix(warehouse.catalog_prefix)
        df = warehouse.spark.table(table.catalog_name)
        return df.select(
            F.lit(namespace).alias("namespace"),
            F.lit(table.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_all(map(describe_table, typed_tables(warehouse)))


def count_facts_per_day(dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the date dimension with a fact count for each date."""
    daily_counts = facts.groupBy("date_key").agg(F.count("*").alias("fact_count"))
    return dates.join(daily_counts, "date_key", "left").fillna({"fact_count": 0})
