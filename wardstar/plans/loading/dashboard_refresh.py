"""Run the daily load, refresh the dashboard's import files and summarize the changes."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.folders import Folder
from wardstar.functions.dates import month_number
from wardstar.operators.columns import union_all
from wardstar.plans.loading.daily import DailyRun, RetryPolicy, run_daily_refresh
from wardstar.plans.reports.exports import export_dashboard_import
from wardstar.plans.reports.views import KPI_VIEWS
from wardstar.plans.star import Star
from wardstar.scratch import materialize
from wardstar.session import run_concurrently
from wardstar.sources.warehouse import Warehouse

_DIMENSION_KEYS = {"dim_hospital": "provider_id", "dim_date": "date_key"}
_DATASETS = (*_DIMENSION_KEYS, *KPI_VIEWS)

_MONTHS = "January,February,March,April,May,June,July,August,September,October,November,December"
_PERIODS_PER_MASK = 64


def refresh_dashboard_import(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    run_time: datetime,
    destination: str,
    retry: RetryPolicy = RetryPolicy(),
    **daily_options,
) -> tuple[DailyRun, DataFrame]:
    """Run the daily job and export the dashboard datasets, even if the quality gate fails.

    Returns the run and a comparison of each dataset's exported rows, keys and cases before and
    after it. If there is no previous export, the current star schema is exported as a baseline.
    """
    spark = warehouse.spark
    if not Folder(spark, destination).names():
        for table in warehouse.star_tables.values():
            table.create()
        retry.run(export_dashboard_import, Star.of(warehouse), destination)
    snapshot_jobs = [
        partial(materialize, _read_published_keys(spark, destination, name))
        for name in _DATASETS
    ]
    before = run_concurrently(spark, snapshot_jobs)
    run = run_daily_refresh(warehouse, locations, run_time, retry, **daily_options)
    retry.run(export_dashboard_import, Star.of(warehouse), destination)
    after = [_read_published_keys(spark, destination, name) for name in _DATASETS]
    return run, union_all(map(_summarize_changes, _DATASETS, before, after))


def _read_published_keys(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Read an export's key columns and ``cases``. The ``period`` key is a month or quarter index."""
    if view := KPI_VIEWS.get(name):
        key_columns = [
            *view.hospital_columns,
            *(["measure_name"] if view.by_measure else []),
        ]
        month = month_number(F.col("year"), F.find_in_set("month_name", F.lit(_MONTHS)))
        period = month if view.is_monthly else F.col("year") * 4 + F.col("quarter") - 1
        cases = F.col(view.cases_column)
    else:
        key_columns = [_DIMENSION_KEYS[name]]
        period = F.lit(0)
        cases = F.lit(None)
    df = spark.read.parquet(f"{destination}/{name}")
    return df.select(
        *key_columns, period.alias("period"), cases.cast("long").alias("cases")
    )


def _build_period_bitmasks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Losslessly encode the keys of two snapshots as bitmasks, leaving far fewer rows to compare.

    Keys that differ only in period share a row, with one mask per snapshot and one bit per period.
    """
    mask_index = F.expr(f"period DIV {_PERIODS_PER_MASK}").alias("span")
    period_bit = F.expr(f"shiftleft(1L, period % {_PERIODS_PER_MASK})")

    def snapshot_aggregates(snapshot: str) -> list[Column]:
        in_snapshot = F.col("moment") == snapshot
        return [
            F.bit_or(F.when(in_snapshot, period_bit).otherwise(0)).alias(
                f"periods_{snapshot}"
            ),
            F.count_if(in_snapshot).alias(f"rows_{snapshot}"),
            F.sum(F.when(in_snapshot, F.col("cases"))).alias(f"cases_{snapshot}"),
        ]

    return (
        before.withColumn("moment", F.lit("before"))
        .union(after.withColumn("moment", F.lit("after")))
        .groupBy(*before.drop("period", "cases").columns, mask_index)
        .agg(*snapshot_aggregates("before"), *snapshot_aggregates("after"))
    )


def _summarize_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    def count_unmatched_rows(snapshot: str, other: str) -> Column:
        # A view has one row for each bit. A dimension's key may repeat, but has only one period.
        period_count = F.bit_count(F.expr(f"periods_{snapshot} & ~periods_{other}"))
        unmatched_count = F.when(
            F.col(f"rows_{other}") == 0, F.col(f"rows_{snapshot}")
        ).otherwise(period_count)
        return F.zeroifnull(F.sum(unmatched_count))

    return _build_period_bitmasks(before, after).select(
        F.lit(name).alias("dataset"),
        *(
            F.zeroifnull(F.sum(column)).alias(column)
            for column in ("rows_before", "rows_after")
        ),
        count_unmatched_rows("after", "before").alias("keys_added"),
        count_unmatched_rows("before", "after").alias("keys_dropped"),
        *(F.sum(column).alias(column) for column in ("cases_before", "cases_after")),
    )
