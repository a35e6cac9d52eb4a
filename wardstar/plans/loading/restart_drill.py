"""Verify that the daily job recovers from a mid-load crash on a deployment's own storage."""

from collections.abc import Mapping
from datetime import datetime
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.plans.loading.daily import RetryPolicy, run_daily_refresh
from wardstar.plans.star import Star
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass retries and error handlers."""


class _CrashingTable(Table):
    def _write(self, df: DataFrame, path: str) -> NoReturn:
        super()._write(df, path)
        raise SimulatedCrash(f"stopped before publishing {path}")


class _CrashingWarehouse(Warehouse):
    @property
    def facts(self) -> Table:
        table = super().facts
        return _CrashingTable(
            table.namespace, table.name, table.schema, table.seed, table.layout
        )


def run_until_crash(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    run_time: datetime,
    retry_policy: RetryPolicy,
) -> None:
    """Run the daily job and inject a crash at the worst point, just before the fact commit.

    Both dimensions are committed by then, and the new facts are written but not yet visible.
    """
    try:
        run_daily_refresh(
            _CrashingWarehouse(**vars(warehouse)), locations, run_time, retry_policy
        )
    except SimulatedCrash:
        return
    raise RuntimeError("the daily job ended without reaching the fact append")


def run_restart_drill(
    warehouse: Warehouse,
    locations: Mapping[str, str],
    run_time: datetime,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Crash and restart the daily job, then verify that a further rerun inserts no rows.

    Returns the resulting fact counts per hospital.
    """
    initial_max_key = warehouse.highest_key("encounter_key")
    run_until_crash(warehouse, locations, run_time, retry_policy)
    run_daily_refresh(warehouse, locations, run_time, retry_policy)
    rerun = run_daily_refresh(warehouse, locations, run_time, retry_policy)
    if any(counts.inserted for counts in rerun.loaded.values()):
        raise RuntimeError(f"a rerun on the same pages inserted rows: {rerun.loaded}")
    return count_facts_per_hospital(Star.of(warehouse), initial_max_key)


def count_facts_per_hospital(star: Star, high_water_mark: int) -> DataFrame:
    """Count total, new and undated facts for every hospital, and sum its encounter volume.

    A fact is new if its key exceeds ``high_water_mark``.
    """
    fact_counts = star.facts.groupBy("hospital_key").agg(
        F.count("*").alias("fact_count"),
        F.count_if(F.col("encounter_key") > high_water_mark).alias("new_facts"),
        F.count_if(F.isnull("period_start")).alias("undated_facts"),
        F.sum("encounter_volume").alias("total_encounters"),
    )
    return (
        star.hospitals.select("hospital_key", "provider_id", "hospital_name", "region")
        .join(fact_counts, "hospital_key", "left")
        .fillna(0, ["fact_count", "new_facts", "undated_facts"])
        .drop("hospital_key")
    )
