"""Maintenance job entry points. Each runs on a sandbox copy of the star schema in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_timestamp_literal
from wardstar.plans.maintenance import layout, revisions, summaries
from wardstar.plans.star import Star
from wardstar.sources.inputs import read_input
from wardstar.sources.warehouse import Warehouse


def enrich_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge length-of-stay reports into the fact table and return the updated facts."""
    reports = read_input(spark, data_dir, "los_reports")
    return revisions.enrich_length_of_stay(Warehouse.sandbox(spark, data_dir), reports)


def apply_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrected source scores to the fact table and return the updated facts."""
    raw_results = read_input(spark, data_dir, "complications_deaths")
    return revisions.apply_score_corrections(
        Warehouse.sandbox(spark, data_dir), raw_results
    )


def deduplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate facts and return them, each with the key of the retained row."""
    return revisions.deduplicate_facts(
        Warehouse.sandbox(spark, data_dir, ["fact_encounters"])
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table, sorted by period, and return a summary per year."""
    return layout.compact_facts(Warehouse.sandbox(spark, data_dir, ["fact_encounters"]))


def refresh_volume_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Summarize facts loaded before ``cutoff``, merge the rest, then replay that batch (a no-op)."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    star = Star.of(warehouse)
    is_history = F.col("loaded_at") < utc_timestamp_literal(cutoff)
    summaries.merge_into_volume_summary(warehouse, star.where(is_history), "history")
    for _ in range(2):
        summaries.merge_into_volume_summary(
            warehouse, star.where(~is_history), f"{cutoff:%Y%m%d}"
        )
    return summaries.read_volume_summary(warehouse)
