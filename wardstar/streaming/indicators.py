"""Streaming KPIs over incoming measure results, available ahead of the daily load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.clinical import READMISSION, is_cauti_measure
from wardstar.functions.dates import Calendar, to_date_key, month_number, year_and_month
from wardstar.functions.parsing import all_not_null
from wardstar.operators.joins import (
    lookup_join,
    anti_join_aggregate,
    filter_by_batch_ranges,
)
from wardstar.operators.sizing import estimate_size_bytes
from wardstar.operators.totals import mean, roll_up_totals, total, aggregate_totals
from wardstar.plans.loading.facts import parse_results
from wardstar.plans.maintenance.summaries import fold_in
from wardstar.schemas import (
    COMPLICATIONS_DEATHS,
    DOUBLE,
    INT,
    LONG,
    STRING,
    make_schema,
)
from wardstar.sources.table import TableLayout, Table
from wardstar.sources.warehouse import Warehouse
from wardstar.streaming.result_table import ResultTable
from wardstar.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_job

# Partitions are compacted when they exceed one file per 16 MB by more than this many files.
MAX_SMALL_FILES = 64

_MONTH_KEYS = ("region", "category", "year", "month")
_MONTHLY_TOTALS_SCHEMA = make_schema(
    region=STRING,
    category=STRING,
    year=INT,
    month=INT,
    fact_count=LONG,
    score_sum=DOUBLE,
    score_count=LONG,
    sample_size_sum=LONG,
    sample_size_count=LONG,
)
_ROLLING_CAUTI_SCHEMA = make_schema(
    provider_id=STRING, year=INT, month=INT, rolling_index=DOUBLE, result_count=LONG
)


def _get_dated_scores(raw_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return parsed, scored results whose period starts in ``calendar``, adding year and month."""
    results_df = parse_results(raw_df).where(all_not_null("score"))
    in_range_df = results_df.where(
        F.col("period_start").between(calendar.first_day, calendar.last_day)
    )
    return in_range_df.withColumns(
        {"year": F.year("period_start"), "month": F.month("period_start")}
    )


def _monthly_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.analytics("live_monthly_totals", _MONTHLY_TOTALS_SCHEMA)


def start_monthly_kpis(
    warehouse: Warehouse, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain totals by region, category and month over the deduplicated stream."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        results_df = _get_dated_scores(
            _deduplicate_across_batches(warehouse, batch_df, batch), warehouse.calendar
        )
        measures_df = warehouse.measures.read().select("measure_id", "category")
        provider_totals_df = aggregate_totals(
            lookup_join(results_df, measures_df, ["measure_id"]),
            ["provider_id", "category", "year", "month"],
            ["score", "sample_size"],
        )
        regions_df = warehouse.hospitals.read().select("provider_id", "region")
        totals_df = roll_up_totals(
            provider_totals_df.join(regions_df, "provider_id"), _MONTH_KEYS
        )
        fold_in(_monthly_totals_table(warehouse), totals_df, _MONTH_KEYS, batch)

    _monthly_totals_table(warehouse).create()
    return start_job(warehouse, "monthly_kpis", stream_df, process_batch, trigger)


def seen_results_table(warehouse: Warehouse) -> Table:
    """Return the table of all distinct results received, partitioned by ``fetched_at`` date."""
    daily_layout = TableLayout(folder=lambda: to_date_key(F.col("fetched_at")))
    return warehouse.raw("SEEN_RESULTS", COMPLICATIONS_DEATHS, daily_layout)


def _deduplicate_across_batches(
    warehouse: Warehouse, batch_df: DataFrame, batch: str
) -> DataFrame:
    """The batch's distinct rows that no earlier batch had.

    ``dropDuplicates`` would keep every row ever seen in executor state, and would send all copies
    of a row to one task. Here copies collapse before the shuffle, and the rows seen are a table.
    Copies share their ``fetched_at``, so only the folders of the batch's own days are compared,
    and those are tidied up when they have collected many small files.
    """
    seen_table = seen_results_table(warehouse)
    seen_table.create()
    if not seen_table.has_batch(batch):
        seen_df = seen_table.read_near(batch_df)
        if (
            len(files := seen_df.inputFiles())
            > MAX_SMALL_FILES + estimate_size_bytes(seen_df) // 2**24
        ):
            seen_table.replace_files(files, seen_table.clustered(seen_df))
        candidates_df = filter_by_batch_ranges(seen_df, batch_df.select("fetched_at"))
        seen_table.append(
            anti_join_aggregate(
                batch_df.distinct(), candidates_df, batch_df.columns, True
            ),
            batch,
        )
    return seen_table.read_batch(batch)


def monthly_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the monthly KPIs over all results received so far."""
    readmission_rate = F.when(F.col("category") == READMISSION, mean("score") / 100)
    totals_df = _monthly_totals_table(warehouse).read()
    return totals_df.select(
        *_MONTH_KEYS,
        F.col("fact_count").alias("result_count"),
        total("sample_size").alias("total_encounters"),
        mean("score").alias("avg_score"),
        readmission_rate.alias("avg_readmission_rate"),
    )


def rolling_cauti(warehouse: Warehouse) -> ResultTable:
    """Return the table of trailing three-month CAUTI indexes by hospital and month."""
    keys = ["provider_id", "year", "month"]
    return ResultTable(warehouse, "live_rolling_cauti", _ROLLING_CAUTI_SCHEMA, keys)


def start_rolling_cauti(
    warehouse: Warehouse, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the ``rolling_cauti`` table. The state is one sum and count per provider and month.

    The CAUTI measures are read at startup, so restart the job to pick up new ones.
    """
    measures_df = warehouse.measures.read().where(
        is_cauti_measure(F.col("measure_name"))
    )
    scores_df = _get_dated_scores(stream_df, warehouse.calendar)
    result_month = month_number(F.col("year"), F.col("month"))
    rolling_df = (
        lookup_join(
            scores_df,
            measures_df,
            ["measure_id"],
            "left_semi",
            spread_by=["provider_id"],
        )
        .withColumn("window_end", warehouse.calendar.months_reached(result_month, 3))
        .groupBy("provider_id", "window_end")
        .agg(F.avg("score").alias("rolling_index"), F.count("*").alias("result_count"))
    )

    def process_batch(updates_df: DataFrame, batch: str) -> None:
        matched_df = updates_df.join(
            warehouse.hospitals.read().select("provider_id"), "provider_id"
        )
        monthly_df = matched_df.select("*", *year_and_month(F.col("window_end")))
        rolling_cauti(warehouse).upsert(monthly_df, batch)

    return start_job(warehouse, "rolling_cauti", rolling_df, process_batch, trigger)
