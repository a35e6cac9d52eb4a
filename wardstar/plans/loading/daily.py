"""Daily job: ingest landed pages, load the star schema, refresh views and run the quality gate.

Every step publishes its table atomically and is idempotent, so the job can recover from a
failure at any point by being rerun.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_timestamp_literal
from wardstar.operators.columns import create_literal_df, row_count
from wardstar.plans.loading import ingest
from wardstar.plans.loading.dimensions import (
    LoadCounts,
    merge_hospitals,
    merge_measures,
)
from wardstar.plans.loading.facts import load_facts
from wardstar.plans.loading.rollback import record_load
from wardstar.plans.loading.star_schema import fill_calendar
from wardstar.plans.quality.gate import GateResult, run_gate
from wardstar.plans.reports.views import refresh_kpi_views
from wardstar.plans.star import Star
from wardstar.schemas import LONG, STRING, TIMESTAMP, make_schema
from wardstar.sources.pages import read_pages
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_RUN_LOG_SCHEMA = make_schema(run_time=TIMESTAMP, status=STRING, failure=STRING)
_REPORT_SCHEMA = make_schema(object_name=STRING, rows_affected=LONG, row_count=LONG)


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed step and the delay between attempts."""

    retries: int = 2
    delay_seconds: float = 300

    def run(self, step: Callable[..., Result], *args, **kwargs) -> Result:
        """Run a step, retrying on failure.

        A ``ValueError`` indicates invalid input or configuration. It isn't transient, so it is
        raised without a retry.
        """
        for _ in range(self.retries):
            try:
                return step(*args, **kwargs)
            except ValueError:
                raise
            except Exception:
                log.warning(
                    "%s failed and will be retried", step.__name__, exc_info=True
                )
                time.sleep(self.delay_seconds)
        return step(*args, **kwargs)


@dataclass(frozen=True)
class DailyRun:
    """The result of a run. A failed quality check fails the run but doesn't roll back its loads."""

    ingested: Sequence[ingest.IngestResult]
    loaded: Mapping[str, LoadCounts]
    views: Mapping[str, str]
    gate: GateResult

    @property
    def succeeded(self) -> bool:
        return self.gate.failure is None


def run_log(warehouse: Warehouse) -> Table:
    """Return the run log, with one row per finished run: ``succeeded``, or ``failed`` and why."""
    return warehouse.analytics("run_log", _RUN_LOG_SCHEMA)


def run_daily_refresh(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    run_time: datetime,
    retry: RetryPolicy = RetryPolicy(),
    reader: ingest.PageReader = read_pages,
    undoable: bool = False,
) -> DailyRun:
    """Run all steps in order and log the run. ``locations`` maps each dataset to its pages.

    A step that exhausts its retries raises, and the remaining steps are skipped. With
    ``undoable``, the loads are recorded under the date of ``run_time`` so they can be rolled back.
    """
    try:
        run = _run_steps(warehouse, locations, run_time, retry, reader, undoable)
    except Exception as error:
        _log_run(warehouse, run_time, failure=f"{type(error).__name__}: {error}")
        raise
    _log_run(warehouse, run_time, run.gate.failure)
    return run


def _run_steps(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    run_time: datetime,
    retry: RetryPolicy,
    reader: ingest.PageReader,
    undoable: bool,
) -> DailyRun:
    retry.run(warehouse.create_namespaces)
    retry.run(fill_calendar, warehouse)
    ingest_results = retry.run(
        ingest.ingest_datasets, warehouse, locations, reader=reader
    )
    hospitals = ingest.read_ingested_rows(warehouse, "hospital_general")
    results = ingest.read_ingested_rows(warehouse, "complications_deaths")
    if undoable:
        audit_columns = {
            "load_date": F.lit(run_time.date()),
            "loaded_at": utc_timestamp_literal(run_time),
        }
        timestamped_dfs = [df.withColumns(audit_columns) for df in (hospitals, results)]
        retry.run(record_load, warehouse, *timestamped_dfs)
    load_counts = {
        "dim_hospital": retry.run(merge_hospitals, warehouse, hospitals, run_time),
        "dim_diagnosis": retry.run(merge_measures, warehouse, results, run_time),
        "fact_encounters": retry.run(
            load_facts, warehouse, results, run_time, match_undated=True
        ),
    }
    views = retry.run(refresh_kpi_views, warehouse)
    return DailyRun(
        ingest_results, load_counts, views, retry.run(run_gate, Star.of(warehouse))
    )


def _log_run(warehouse: Warehouse, run_time: datetime, failure: str | None) -> None:
    entry = (
        utc_timestamp_literal(run_time),
        "failed" if failure else "succeeded",
        failure,
    )
    run_log(warehouse).append(
        create_literal_df(warehouse.spark, [entry], _RUN_LOG_SCHEMA)
    )


def build_run_report(warehouse: Warehouse, run: DailyRun) -> DataFrame:
    """Report affected and total rows per table and view, and the number of quality checks passed."""
    spark = warehouse.spark
    rows = [(load.dataset, load.row_count, load.row_count) for load in run.ingested]
    for name, counts in run.loaded.items():
        rows.append(
            (name, counts.affected, row_count(warehouse.star_tables[name].read()))
        )
    rows += [
        (view, 0, row_count(spark.table(name))) for view, name in run.views.items()
    ]
    rows.append(("dq_gate", 0, run.gate.passed_count))
    return create_literal_df(spark, rows, _REPORT_SCHEMA)
