"""Hospital scores adjusted for the mix of measures that each hospital reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup_join
from wardstar.plans.star import Star
from wardstar.scratch import materialize
from wardstar.session import shuffle_partitions


def adjusted_scores(star: Star, iterations: int = 10) -> DataFrame:
    """Fit positive scores as hospital factor times measure level, using alternating updates.

    A factor above 1 means higher scores than expected for the hospital's mix of measures. The
    facts are scanned once and aggregated by hospital and measure. The aggregates stay partitioned
    by hospital, so each iteration shuffles only one partial sum per measure and task.
    """
    scored = star.where(F.col("score") > 0).with_measures()
    totals = (
        scored.hospital_totals(["diagnosis_key", "provider_id"], "score")
        .select("provider_id", "diagnosis_key", "fact_count", "score_sum")
        .repartition(shuffle_partitions(star.spark), "provider_id")
        .sortWithinPartitions("provider_id")
        .persist()
    )
    try:
        window = Window.partitionBy("provider_id")
        factor = F.sum("score_sum").over(window) / F.sum(_expected_total("level")).over(
            window
        )
        with_levels = _fit_measure_levels(
            totals, totals.withColumn("factor", F.lit(1.0))
        )
        for _ in range(iterations - 1):
            with_levels = _fit_measure_levels(
                totals, with_levels.withColumn("factor", factor)
            )
        return materialize(
            with_levels.groupBy("provider_id").agg(
                F.sum("fact_count").alias("fact_count"),
                (F.sum("score_sum") / F.sum("fact_count")).alias("raw_score"),
                (F.sum("score_sum") / F.sum(_expected_total("level"))).alias(
                    "score_factor"
                ),
            )
        )
    finally:
        totals.unpersist()


def _expected_total(multiplier: str) -> Column:
    return F.col("fact_count") * F.col(multiplier)


def _fit_measure_levels(totals: DataFrame, with_factors: DataFrame) -> DataFrame:
    """Fit measure levels given the current hospital factors, and join them to ``totals``."""
    level = F.sum("score_sum") / F.sum(_expected_total("factor"))
    levels = materialize(
        with_factors.groupBy("diagnosis_key").agg(level.alias("level"))
    )
    return lookup_join(totals, levels, ["diagnosis_key"], spread_by=["provider_id"])
