"""Per-hospital scorecards and rankings, aggregated over all facts regardless of date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import round_stable
from wardstar.functions.parsing import all_not_null
from wardstar.operators.columns import row_count
from wardstar.operators.joins import lookup_join
from wardstar.operators.ranking import rank_top_and_bottom, with_running_totals
from wardstar.operators.totals import mean, total
from wardstar.plans.star import Star
from wardstar.scratch import materialize

_HOSPITAL_ID_COLUMNS = ("provider_id", "hospital_name", "state", "region")


def hospital_scorecard(star: Star) -> DataFrame:
    """Compute each hospital's KPIs and composite score (its unweighted mean across all scores)."""
    metric_columns = (
        "score",
        "encounter_volume",
        "readmission_rate",
        "avg_los_days",
        "cauti_index",
    )
    return star.hospital_totals(_HOSPITAL_ID_COLUMNS, *metric_columns).select(
        *_HOSPITAL_ID_COLUMNS,
        round_stable(mean("score"), 2).alias("composite_score"),
        total("encounter_volume").alias("total_encounters"),
        round_stable(mean("readmission_rate"), 2).alias("avg_readmission"),
        round_stable(mean("avg_los_days"), 1).alias("avg_los"),
        round_stable(mean("cauti_index"), 3).alias("avg_cauti"),
    )


def scorecard_percentile_tails(
    star: Star, top: float = 0.10, bottom: float = 0.90
) -> DataFrame:
    """Return the hospitals whose percent rank is at most ``top`` or at least ``bottom``.

    Hospitals are ranked by composite score, descending with nulls first. Ties share a rank, so
    ranks are computed from a score histogram without sorting the hospital rows.
    """
    scorecard = materialize(hospital_scorecard(star))
    order = [F.desc_nulls_first("composite_score")]
    histogram = scorecard.groupBy("composite_score").count()
    preceding_count = F.col("reached") - F.col("count")
    percentile = preceding_count / F.greatest(row_count(scorecard) - 1, F.lit(1))
    tails = (
        with_running_totals(histogram, order, {"reached": []}, F.col("count"))
        .select("composite_score", percentile.alias("score_percentile"))
        .where(
            (F.col("score_percentile") <= top) | (F.col("score_percentile") >= bottom)
        )
    )
    ranked = lookup_join(scorecard, tails, ["composite_score"], null_safe=True)
    return ranked.select(*scorecard.columns, "score_percentile").orderBy(*order)


def scorecard_top_bottom(star: Star, size: int = 10) -> DataFrame:
    """Return exactly the top ``size`` and bottom ``size`` hospitals by composite score."""
    return rank_top_and_bottom(
        hospital_scorecard(star), "composite_score", "provider_id", size
    )


def los_vs_readmission(star: Star) -> DataFrame:
    """Return scatter points of mean length of stay vs. readmission rate for hospitals with both."""
    axes = ["avg_los", "avg_readmission"]
    points = hospital_scorecard(star).select(
        "provider_id", "hospital_name", "region", *axes
    )
    return points.where(all_not_null(*axes))


def rank_hospitals(star: Star) -> DataFrame:
    """Rank all hospitals by composite score, nationally and within each state."""
    output_columns = ["provider_id", "hospital_name", "state", "composite_score"]
    order = [F.desc_nulls_first("composite_score"), F.asc("provider_id")]
    rank_partitions = {"report_position": [], "state_position": ["state"]}
    ranked = with_running_totals(
        hospital_scorecard(star).select(*output_columns), order, rank_partitions
    )
    return ranked.select(*rank_partitions, *output_columns)


def excess_readmissions(star: Star, limit: float = 3.0) -> DataFrame:
    """Compare each hospital's observed readmissions with those expected at national rates.

    Sampling noise pushes small hospitals to both extremes of a ranking by mean rate. As in a funnel
    plot, a hospital is labeled ``worse`` or ``better`` only beyond ``limit`` binomial standard
    deviations. Only facts with a positive sample size and a rate between 0 and 1 are included.
    """
    rate = F.col("readmission_rate")
    cases = F.col("sample_size")
    valid_star = star.where(rate.between(0, 1) & (cases > 0)).with_measures()
    group_totals = materialize(
        valid_star.deriving(readmitted=rate * cases).hospital_totals(
            ["diagnosis_key", "provider_id"], "sample_size", "readmitted"
        )
    )
    national_rate = F.sum(total("readmitted")) / F.sum(total("sample_size"))
    benchmarks = materialize(
        group_totals.groupBy("diagnosis_key").agg(national_rate.alias("national"))
    )
    expected = total("sample_size") * F.col("national")
    stddev = F.sqrt(F.sum(expected * (1 - F.col("national"))))
    hospitals = (
        lookup_join(group_totals, benchmarks, ["diagnosis_key"])
        .groupBy("provider_id")
        .agg(
            F.sum(total("sample_size")).alias("total_cases"),
            F.sum(total("readmitted")).alias("observed"),
            F.sum(expected).alias("expected"),
            round_stable(
                F.try_divide(F.sum(total("readmitted") - expected), stddev), 3
            ).alias("z"),
        )
    )
    standing = (
        F.when(F.col("z") > limit, "worse")
        .when(F.col("z") < -limit, "better")
        .otherwise("usual")
    )
    return hospitals.withColumn("standing", standing).withColumnRenamed("z", "z_score")


def standardized_scorecard(star: Star) -> DataFrame:
    """Compute each hospital's mean T-score per category, weighting measures equally.

    The composite score mixes rates, minutes and percentages. Here each measure is first scaled to
    a mean of 50 and a standard deviation of 10. Measures with zero variance are excluded.
    """
    group_stats = materialize(
        star.having("score")
        .facts.groupBy("hospital_key", "diagnosis_key")
        .agg(*moment_exprs("score"))
        .join(star.hospitals.select("hospital_key", "provider_id"), "hospital_key")
    )
    measure_stats = compute_measure_stats(group_stats).join(
        star.measures.select("diagnosis_key", "category"), "diagnosis_key"
    )
    t_score = 50 + 10 * F.try_divide(F.col("mean") - F.col("center"), "deviation")
    return (
        lookup_join(group_stats, materialize(measure_stats), ["diagnosis_key"])
        .groupBy("provider_id", "category")
        .agg(
            F.count("*").alias("measure_count"), F.avg(t_score).alias("standard_score")
        )
    )


def moment_exprs(name: str) -> list[Column]:
    """Return the per-group aggregates of a fact column that ``compute_measure_stats`` requires."""
    return [
        F.count("*").alias("size"),
        F.avg(name).alias("mean"),
        F.var_pop(name).alias("variance"),
        F.min(name).alias("lowest"),
        F.max(name).alias("highest"),
    ]


def compute_measure_stats(group_stats: DataFrame) -> DataFrame:
    """Compute the fact-level mean and standard deviation of each non-constant measure.

    ``group_stats`` holds the ``moment_exprs`` aggregates. Total variance is the within-group plus
    the between-group variance. Computing it around the known mean avoids the catastrophic
    cancellation of the sum-of-squares formula.
    """

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("size")) / F.sum("size")

    measure_means = (
        group_stats.groupBy("diagnosis_key")
        .agg(
            weighted_mean(F.col("mean")).alias("center"),
            (F.min("lowest") < F.max("highest")).alias("varies"),
        )
        .where("varies")
    )
    mean_squared_deviation = F.col("variance") + (F.col("mean") - F.col("center")) ** 2
    return (
        lookup_join(group_stats, materialize(measure_means), ["diagnosis_key"])
        .groupBy("diagnosis_key", "center")
        .agg(F.sqrt(weighted_mean(mean_squared_deviation)).alias("deviation"))
    )
