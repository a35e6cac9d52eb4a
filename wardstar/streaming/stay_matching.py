"""Match measure results to length-of-stay reports, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.plans.loading.facts import RESULT_KEY
from wardstar.plans.maintenance.revisions import (
    filter_valid_scores,
    filter_valid_stay_reports,
)
from wardstar.schemas import DATE, DOUBLE, STRING, TIMESTAMP, make_schema
from wardstar.sources.warehouse import Warehouse
from wardstar.streaming.result_table import ResultTable
from wardstar.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_job

_STAY_MATCHES_SCHEMA = make_schema(
    provider_id=STRING,
    measure_id=STRING,
    period_start=DATE,
    score=DOUBLE,
    fetched_at=TIMESTAMP,
    avg_los_days=DOUBLE,
    reported_at=TIMESTAMP,
)


def stay_matches(warehouse: Warehouse) -> ResultTable:
    """Return the table of the latest result and latest report for each key that has both."""
    return ResultTable(warehouse, "live_stay_matches", _STAY_MATCHES_SCHEMA, RESULT_KEY)


def start_stay_matching(
    warehouse: Warehouse,
    results: DataFrame,
    reports: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``stay_matches`` table, with no limit on the delay between the two streams.

    A stream-stream join would buffer every row and emit every pair within a key. Aggregating the
    union of both streams keeps one row of state per key, and reduces hot keys before the shuffle.
    """
    result_struct = F.struct("fetched_at", "score").alias("result")
    report_struct = F.struct(
        "reported_at", F.col("los_days").alias("avg_los_days")
    ).alias("report")
    scores_df = filter_valid_scores(results).select(*RESULT_KEY, result_struct)
    stays_df = filter_valid_stay_reports(reports).select(*RESULT_KEY, report_struct)
    matches_df = (
        scores_df.unionByName(stays_df, allowMissingColumns=True)
        .groupBy(*RESULT_KEY)
        .agg(F.max("result").alias("result"), F.max("report").alias("report"))
        .where(F.isnotnull("result") & F.isnotnull("report"))
        .select(*RESULT_KEY, "result.*", "report.*")
    )
    return start_job(
        warehouse, "stay_matching", matches_df, stay_matches(warehouse).upsert, trigger
    )
