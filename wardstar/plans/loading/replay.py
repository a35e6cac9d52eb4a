"""Backfill multiple days of source data in a single pass, with the same result as daily loads.

Sequential loads would rewrite both dimensions and scan all existing facts once per day. However,
the result depends only on first and last load dates: a provider is inserted on its first date and
updated from its last, a measure takes its name from its first date, and each fact grain key is
inserted on the first date it is loadable. The cost is therefore independent of the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.columns import row_count, union_all
from wardstar.operators.joins import lookup_join, filter_new_rows, anti_join_aggregate
from wardstar.operators.merge import update_rows
from wardstar.operators.ranking import with_running_totals
from wardstar.operators.winners import first_per_key, smallest
from wardstar.plans.loading import dimensions, facts
from wardstar.plans.loading.rollback import record_load
from wardstar.plans.star import Star
from wardstar.scratch import materialize, scratch_scope
from wardstar.sources.warehouse import Warehouse

_COUNT_COLUMNS = (
    "hospitals_inserted",
    "hospitals_updated",
    "measures_inserted",
    "facts_inserted",
)


@scratch_scope()
def replay_daily_loads(
    warehouse: Warehouse,
    hospitals: DataFrame,
    results: DataFrame,
    undoable: bool = False,
) -> DataFrame:
    """Load each ``fetched_at`` date as if run sequentially, and return the load counts per day.

    Each day's results match only the hospitals known by that date, and dropped rows aren't retried
    on later days. With ``undoable``, any of the days can be rolled back afterwards.
    """
    if undoable:
        dated_sources = (_with_load_date(df) for df in (hospitals, results))
        record_load(
            warehouse,
            *(df.withColumn("loaded_at", _load_time()) for df in dated_sources)
        )
    for table in (warehouse.hospitals, warehouse.measures, warehouse.facts):
        table.create()
    facts_before = row_count(warehouse.facts.read())

    provider_load_dates = _replay_hospitals(warehouse, hospitals)
    new_measures = _replay_measures(warehouse, results)
    new_facts = _replay_facts(
        warehouse, results, provider_load_dates.where("is_arrival")
    )

    hospital_event = F.when(F.col("is_arrival"), _COUNT_COLUMNS[0]).otherwise(
        _COUNT_COLUMNS[1]
    )
    events = union_all(
        df.select("load_date", F.lit(event).alias("event"))
        for df, event in [
            (_with_load_date(hospitals), "delivered"),
            (_with_load_date(results), "delivered"),
            (provider_load_dates, hospital_event),
            (new_measures, "measures_inserted"),
            (new_facts, "facts_inserted"),
        ]
    )
    daily_counts = events.groupBy("load_date").agg(
        *(F.count_if(F.col("event") == name).alias(name) for name in _COUNT_COLUMNS)
    )
    daily_counts = with_running_totals(
        daily_counts, [F.col("load_date")], {"added": []}, F.col("facts_inserted")
    )
    facts_after = (F.col("added") + facts_before).alias("facts_after")
    report = warehouse.analytics("replayed_days")
    report.replace(daily_counts.select("load_date", *_COUNT_COLUMNS, facts_after))
    return report.read()


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", F.col("fetched_at").cast("date"))


def _load_time() -> Column:
    """Return the time the daily job would have run: 06:00 on the day after ``load_date``."""
    return F.col("load_date").cast("timestamp_ntz") + F.expr("INTERVAL 30 HOURS")


def _replay_hospitals(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Upsert the hospitals, and return each provider's load dates with its insert date flagged."""
    records = _with_load_date(dimensions.clean_hospital_records(source_df))
    daily_records = dimensions.get_latest_hospital_records(
        records, per=["provider_id", "load_date"]
    )
    existing_providers = warehouse.hospitals.read().select(
        "provider_id", F.lit(True).alias("is_stored")
    )
    provider_window = Window.partitionBy("provider_id")
    daily_records = materialize(
        dimensions.build_hospital_rows(daily_records, _load_time())
        .join(existing_providers, "provider_id", "left")
        .withColumn(
            "is_first", F.col("load_date") == F.min("load_date").over(provider_window)
        )
        .withColumn(
            "is_last", F.col("load_date") == F.max("load_date").over(provider_window)
        )
        .withColumn("is_arrival", F.col("is_first") & F.isnull("is_stored"))
    )
    earliest = daily_records.where("is_first")
    latest = daily_records.where("is_last")
    merged = update_rows(
        earliest, latest, "provider_id", dimensions.OVERWRITTEN_COLUMNS
    )
    dimensions.upsert_hospitals(warehouse, merged)
    return daily_records.select("provider_id", "load_date", "is_arrival")


def _replay_measures(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Insert the new measures, and return them with their first load date."""
    records = _with_load_date(dimensions.clean_measure_records(source_df))
    daily_names = records.select("measure_id", "load_date", "measure_name").distinct()
    earliest = first_per_key(
        daily_names, ["measure_id"], [F.col("load_date"), smallest("measure_name")]
    )
    new_measures = materialize(
        anti_join_aggregate(earliest, warehouse.measures.read(), ["measure_id"])
    )
    dimensions.insert_measures(
        warehouse, dimensions.build_measure_rows(new_measures, _load_time())
    )
    return new_measures


def _replay_facts(
    warehouse: Warehouse, source_df: DataFrame, new_providers: DataFrame
) -> DataFrame:
    """Append the new facts, and return the loaded results with their load dates."""
    star = Star.of(warehouse)
    results = facts.loadable_results(_with_load_date(source_df), star, "load_date")
    provider_insert_dates = new_providers.select(
        "provider_id", F.col("load_date").alias("known_from")
    )
    loadable_results = materialize(
        lookup_join(results, provider_insert_dates, ["provider_id"], "left")
        .where(F.isnull("known_from") | (F.col("known_from") <= F.col("load_date")))
        .drop("provider_id", "measure_id", "known_from")
    )
    first_load_dates = loadable_results.groupBy(*facts.FACT_GRAIN).agg(
        F.min("load_date").alias("load_date")
    )
    first_load_dates, existing_facts = facts.get_results_and_existing_facts(
        first_load_dates, warehouse.facts
    )
    new_keys = filter_new_rows(
        first_load_dates, existing_facts, facts.FACT_GRAIN, null_safe=True
    )
    new_results = materialize(
        lookup_join(
            loadable_results, new_keys, new_keys.columns, "left_semi", null_safe=True
        )
    )
    facts.append_facts(warehouse, facts.build_fact_rows(new_results, _load_time()))
    return new_results
