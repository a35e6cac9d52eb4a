"""Outlier detection and reconciliation for score values, which the quality gate does not check."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import stabilize
from wardstar.functions.clinical import READMISSION
from wardstar.functions.parsing import is_missing_marker, all_not_null
from wardstar.operators.cleaning import coerce_numbers
from wardstar.operators.columns import with_pushdown_barrier, union_all
from wardstar.operators.joins import lookup_join
from wardstar.operators.ranking import with_running_totals
from wardstar.plans.loading.facts import RESULT_KEY
from wardstar.plans.star import Star
from wardstar.scratch import materialize
from wardstar.sources.table import Table
from wardstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STORED_SOURCE = "stored"


def compute_score_limits(star: Star, iqr_multiplier: float = 3.0) -> DataFrame:
    """Compute each measure's outlier limits, ``iqr_multiplier`` IQRs beyond its stored Q1 and Q3.

    The quartiles are exact and use range-partitioned running totals of the counts per score. The
    limits are null for a measure with no history or an interquartile range of zero.
    """
    counts = materialize(
        star.having("score").facts.groupBy("diagnosis_key", "score").count()
    )
    sort_cols = [F.col("diagnosis_key"), F.col("score")]
    cumulative_counts = with_running_totals(
        counts, sort_cols, {"reached": ["diagnosis_key"]}, F.col("count")
    )
    total_counts = materialize(
        counts.groupBy("diagnosis_key").agg(F.sum("count").alias("size"))
    )

    def quartile(number: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 4 >= F.col("size") * number, F.col("score"))
        )

    q1, q3 = quartile(1), quartile(3)
    limits = (
        lookup_join(
            cumulative_counts, total_counts, ["diagnosis_key"], spread_by=["score"]
        )
        .groupBy("diagnosis_key")
        .agg(
            F.when(q1 < q3, stabilize(q1 - iqr_multiplier * (q3 - q1))).alias(
                "lower_limit"
            ),
            F.when(q1 < q3, stabilize(q3 + iqr_multiplier * (q3 - q1))).alias(
                "upper_limit"
            ),
        )
    )
    measures = star.measures.select("diagnosis_key", "measure_id", "category")
    return measures.join(limits, "diagnosis_key", "left").drop("diagnosis_key")


def quarantined_scores_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows quarantined by the latest run, with limits and ``reason``."""
    return warehouse.raw("held_scores")


def screen_scores(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Write invalid and outlier scores to ``quarantined_scores_table``; return the rest unchanged.

    Only numeric scores of known measures are validated, and zero always passes.
    """
    limits = compute_score_limits(Star.of(warehouse)).where(
        ~is_missing_marker(F.col("measure_id"))
    )
    numeric_df = coerce_numbers(
        incoming_df.withColumn("number", F.col("score")), ["number"]
    )
    numeric_df = with_pushdown_barrier(numeric_df, "number")
    known_measures = materialize(limits.withColumn("is_known", F.lit(True)))
    score = F.when(F.col("is_known") & (F.col("number") != 0), F.col("number"))
    reason = (
        F.when(score < 0, "negative")
        .when((score > 100) & (F.col("category") == READMISSION), "over_100")
        .when(score < F.col("lower_limit"), "too_low")
        .when(score > F.col("upper_limit"), "too_high")
    )
    checked_df = lookup_join(
        numeric_df, known_measures, ["measure_id"], "left"
    ).withColumn("reason", reason)
    output_cols = [*incoming_df.columns, "lower_limit", "upper_limit", "reason"]
    row_count = quarantined_scores_table(warehouse).replace(
        checked_df.where(all_not_null("reason")).select(*output_cols)
    )
    log.info(
        "%s: %d rows held back", quarantined_scores_table(warehouse).name, row_count
    )
    return checked_df.where(F.isnull("reason")).select(*incoming_df.columns)


def find_conflicting_scores(
    results_by_source: Mapping[str, DataFrame], star: Star
) -> DataFrame:
    """Return results present in two or more sources that have more than one distinct score.

    ``results_by_source`` maps source names to typed results; the stored facts are an extra source.
    Rows are pre-aggregated by result key and score so that heavily duplicated keys stay small.
    """
    stored_df = star.with_measures("measure_id").with_hospitals("provider_id").facts
    sources = {**results_by_source, STORED_SOURCE: stored_df}
    combined_df = union_all(
        df.select(*RESULT_KEY, "score", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    count_exprs = {
        f"{name}_rows": F.count_if(F.col("source") == name) for name in sources
    }
    score_groups = combined_df.where(all_not_null(*RESULT_KEY, "score")).groupBy(
        *RESULT_KEY, "score"
    )
    result_stats = (
        score_groups.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(*RESULT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count("*").alias("score_count"),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
            F.count_if(F.col(f"{STORED_SOURCE}_rows") == 0).alias("unstored_scores"),
        )
    )
    source_count = sum((F.col(name) > 0).cast("int") for name in count_exprs)
    return result_stats.where((source_count > 1) & (F.col("score_count") > 1))
