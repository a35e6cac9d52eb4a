"""Load raw tables into the star schema: hospitals, then measures, then facts referencing both."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from wardstar.operators.columns import create_literal_df, row_count
from wardstar.plans.loading.dimensions import (
    LoadCounts,
    merge_hospitals,
    merge_measures,
)
from wardstar.plans.loading.facts import load_facts
from wardstar.schemas import INT, LONG, STRING, make_schema
from wardstar.sources.warehouse import Warehouse

_REPORT_SCHEMA = make_schema(
    step_no=INT,
    table_name=STRING,
    rows_inserted=LONG,
    rows_updated=LONG,
    rows_after=LONG,
)


def transform_star(
    warehouse: Warehouse,
    hospitals: DataFrame,
    results: DataFrame,
    run_time: datetime,
    match_undated: bool = False,
) -> dict[str, LoadCounts]:
    """Load one batch of hospitals and results. Return the load counts by table, in step order.

    Each step is written before the next starts, so facts reference persisted dimension keys. An
    error aborts the run and leaves the failed step's table unchanged.
    """
    return {
        "dim_hospital": merge_hospitals(warehouse, hospitals, run_time),
        "dim_diagnosis": merge_measures(warehouse, results, run_time),
        "fact_encounters": load_facts(warehouse, results, run_time, match_undated),
    }


def build_transform_report(
    warehouse: Warehouse, steps: Mapping[str, LoadCounts]
) -> DataFrame:
    """Return one row per step, with its load counts and the target table's row count."""
    rows = []
    for step_no, (name, counts) in enumerate(steps.items(), start=1):
        target_df = warehouse.star_tables[name].read()
        rows.append(
            (step_no, name, counts.inserted, counts.updated, row_count(target_df))
        )
    return create_literal_df(warehouse.spark, rows, _REPORT_SCHEMA)
