"""Approximate reports that use fixed-size, mergeable sketches with a small, documented error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.parsing import all_not_null
from wardstar.plans.reports.scorecards import hospital_scorecard
from wardstar.plans.star import Star
from wardstar.scratch import materialize

# 2^14 buckets: a standard error of 0.8% from a sketch of about 8 KB.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def build_hospital_sketches(star: Star) -> DataFrame:
    """Return the fact count and a HyperLogLog sketch of hospitals per region, category and year."""
    group_cols = ["region", "category", "year"]
    hospital_totals = star.dated().with_measures("category").hospital_totals(group_cols)
    return hospital_totals.groupBy(*group_cols).agg(
        F.sum("fact_count").alias("fact_count"),
        F.hll_sketch_agg("hospital_key", SKETCH_BITS).alias("hospitals"),
    )


def estimate_hospital_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct hospitals per year and across all years (null year)."""
    group_cols = ["region", "category"]
    return sketches.groupingSets(
        [[*group_cols, "year"], group_cols], *group_cols, "year"
    ).agg(
        F.sum("fact_count").alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("hospitals")).alias("approx_hospitals"),
    )


def score_quantiles(star: Star) -> DataFrame:
    """Return national benchmarks: approximate p10, p50 and p90 scores per measure and year."""
    levels = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx("score", list(levels.values()), QUANTILE_ACCURACY)
    yearly_df = (
        star.having("score")
        .dated()
        .facts.groupBy("diagnosis_key", "year")
        .agg(F.count("*").alias("score_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(levels)
    ]
    joined_df = yearly_df.join(star.measures, "diagnosis_key")
    return joined_df.select("measure_id", "year", "score_count", *quantile_cols)


def scorecard_tails(star: Star, share: float = 0.1) -> DataFrame:
    """Return approximately the top and bottom ``share`` of hospitals by composite score.

    Uses estimated percentile cutoffs instead of ranking. They are inclusive, so ties stay together.
    """
    score = F.col("composite_score")
    scores_df = materialize(
        hospital_scorecard(star.having("score")).select("provider_id", score)
    )
    cutoffs = F.percentile_approx(score, [share, 1 - share], QUANTILE_ACCURACY)
    tail_labels = F.array(
        F.when(score >= F.col("cutoffs")[1], "top"),
        F.when(score <= F.col("cutoffs")[0], "bottom"),
    )
    return (
        scores_df.withColumn("cutoffs", scores_df.select(cutoffs).scalar())
        .select(F.explode(tail_labels).alias("side"), "provider_id", score)
        .where(all_not_null("side"))
    )
