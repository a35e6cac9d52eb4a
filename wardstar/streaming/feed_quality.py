"""Hourly data quality monitoring for issues that would stop incoming measure results loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.operators.totals import roll_up_totals
from wardstar.plans.loading.facts import parse_results
from wardstar.plans.maintenance.summaries import fold_in
from wardstar.schemas import LONG, TIMESTAMP, make_schema
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse
from wardstar.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_job

_VIOLATION_TYPES = ("null_provider", "unknown_provider", "no_score", "no_start_date")
_HOURLY_COUNTS_SCHEMA = make_schema(
    window_start=TIMESTAMP,
    row_count=LONG,
    **{f"{violation}_count": LONG for violation in _VIOLATION_TYPES},
)


def _hourly_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.analytics("live_feed_quality", _HOURLY_COUNTS_SCHEMA)


def start_feed_quality(
    warehouse: Warehouse, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain counts per hourly ``fetched_at`` window; late rows update their original window.

    Each batch is pre-aggregated by provider before joining the hospital dimension, so a hot key
    doesn't skew the join. Providers are validated against the dimension as of processing time.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        counts_df = _count_violations(batch_df, warehouse.hospitals.read())
        fold_in(_hourly_counts_table(warehouse), counts_df, ["window_start"], batch)

    _hourly_counts_table(warehouse).create()
    return start_job(warehouse, "feed_quality", stream_df, process_batch, trigger)


def _count_violations(batch_df: DataFrame, hospitals: DataFrame) -> DataFrame:
    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("row_count")).otherwise(0)

    provider_counts_df = (
        parse_results(batch_df)
        .groupBy(
            F.window("fetched_at", "1 hour")["start"].alias("window_start"),
            "provider_id",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("score")).alias("no_score_count"),
            F.count_if(F.isnull("period_start")).alias("no_start_date_count"),
        )
        .join(hospitals.select("provider_id", "hospital_key"), "provider_id", "left")
    )
    has_provider_id = F.isnotnull("provider_id")
    violation_counts_df = provider_counts_df.withColumns(
        {
            "null_provider_count": row_count_if(~has_provider_id),
            "unknown_provider_count": row_count_if(
                has_provider_id & F.isnull("hospital_key")
            ),
        }
    )
    return roll_up_totals(violation_counts_df, ["window_start"])


def feed_quality(warehouse: Warehouse) -> DataFrame:
    """Return hourly row counts and counts per violation type. A row may have several violations."""
    counts_df = _hourly_counts_table(warehouse).read()
    return counts_df.withColumnsRenamed(
        {f"{violation}_count": violation for violation in _VIOLATION_TYPES}
    )
