"""Predict the mean length of stay (LOS) for facts that were never enriched with one."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup_join
from wardstar.operators.totals import pooled_mean
from wardstar.plans.star import Star
from wardstar.scratch import materialize

# Categorical predictors of LOS, ordered from broadest to most specific.
EFFECT_COLUMNS = ("diagnosis_key", "hospital_type", "hospital_key")

# Shrinkage pseudo-count: each effect is fitted as if it had this many extra zero-residual facts.
PRIOR_WEIGHT = 1.0


def predict_length_of_stay(
    star: Star, holdout_year: int = 2024, shortest_stay: float = 0.1
) -> DataFrame:
    """Predict LOS for every fact that is missing it or is dated ``holdout_year`` or later.

    The prediction is a baseline LOS times factors for the measure, hospital type and hospital,
    all trained on the remaining facts. Fitting on the log scale targets the median, which
    minimizes absolute error. Categories unseen in training have no effect. Actual values are
    returned alongside the predictions and are never modified.

    The logarithm is undefined for zero and negative values, so training values are clipped to a
    minimum of ``shortest_stay`` days.
    """
    is_training = (F.col("year") < holdout_year) & F.col("avg_los_days").isNotNull()
    fitted = _fit(star.dated().where(is_training), shortest_stay)
    to_predict = replace(fitted, facts=star.facts).dated().where(~is_training)
    joined = to_predict.with_measures("measure_id", "measure_part").with_hospitals(
        "provider_id", "hospital_part"
    )
    return joined.facts.select(
        "encounter_key",
        "provider_id",
        "measure_id",
        F.col("avg_los_days").alias("actual_los"),
        F.exp(F.col("measure_part") + F.col("hospital_part")).alias("predicted_los"),
    )


def _fit(training: Star, shortest_stay: float) -> Star:
    """Return the star with each dimension row's contribution to the predicted log LOS.

    The facts are scanned once and aggregated by hospital and measure. Each effect is then the
    shrunken mean of the residuals left by the broader effects fitted before it.
    """
    log_stay = F.log(F.greatest("avg_los_days", F.lit(shortest_stay)))
    log_scaled = training.with_measures().deriving(log_stay=log_stay)
    totals = materialize(
        log_scaled.hospital_totals(["diagnosis_key", "hospital_type"], "log_stay")
    )
    baseline = F.lit(totals.select(pooled_mean("log_stay")).first()[0] or 0.0)

    totals = totals.withColumn("estimate", baseline)
    measures = training.measures.withColumn("estimate", baseline)
    hospitals = training.hospitals.withColumn("estimate", F.lit(0.0))
    residual_sum = F.sum(
        F.col("log_stay_sum") - F.col("fact_count") * F.col("estimate")
    )
    effect = (residual_sum / (F.sum("fact_count") + PRIOR_WEIGHT)).alias("effect")
    for key in EFFECT_COLUMNS:
        effects = materialize(totals.groupBy(key).agg(effect))
        totals = _add_effect(totals, effects, key)
        if key in measures.columns:
            measures = _add_effect(measures, effects, key)
        else:
            hospitals = _add_effect(hospitals, effects, key)

    estimate = F.col("estimate")
    measures = measures.select(
        "diagnosis_key", "measure_id", estimate.alias("measure_part")
    )
    hospitals = hospitals.select(
        "hospital_key", "provider_id", estimate.alias("hospital_part")
    )
    return replace(
        training, measures=materialize(measures), hospitals=materialize(hospitals)
    )


def _add_effect(df: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    joined = lookup_join(df, effects, [join_key], "left", null_safe=True)
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")
