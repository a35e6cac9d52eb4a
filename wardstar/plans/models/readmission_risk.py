"""Readmission penalty risk: predict which hospitals will exceed the national mean next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import stabilize
from wardstar.functions.parsing import all_not_null
from wardstar.operators.totals import mean
from wardstar.plans.star import Star
from wardstar.scratch import materialize

FEATURES = ("recent_gap", "lasting_gap")

# Shrinkage pseudo-count: gaps assume this many extra facts per hospital at the national mean.
PRIOR_WEIGHT = 2.0


def predict_readmission_risk(star: Star, first_year: int = 2023) -> DataFrame:
    """Predict each hospital's risk of a high rate the following year, from ``first_year`` onward.

    The logistic regression is trained only on outcomes up to ``first_year``, so the outcomes
    returned alongside the risk scores are all held out.
    """
    features = materialize(build_hospital_year_features(star))
    labeled = features.where(F.col("year") < first_year).where(
        all_not_null("next_year_high")
    )
    risk = (1 / (1 + F.exp(-_fit_log_odds(labeled)))).alias("risk")
    holdout = features.where(F.col("year") >= first_year)
    return holdout.select(
        "provider_id", "year", "readmission_rate", "next_year_high", risk
    )


def _fit_log_odds(labeled: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression; 0 if a class is missing."""
    training = labeled.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("next_year_high").cast("double").alias("label"),
    )
    if training.select(F.avg("label")).first()[0] in (None, 0.0, 1.0):
        return F.lit(0.0)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def build_hospital_year_features(star: Star) -> DataFrame:
    """Return the rate, next-year label and point-in-time features per hospital and year.

    ``recent_gap`` is the year's deviation from the unweighted mean of all hospitals' rates, and
    ``lasting_gap`` is that deviation over all years to date. Both shrink toward zero when the
    fact count is low.
    """
    metric = "readmission_rate"
    totals = (
        star.having(metric).dated().hospital_totals(["provider_id", "year"], metric)
    )
    rates = materialize(
        totals.select("provider_id", "year", "fact_count", mean(metric).alias(metric))
    )
    # Safe to broadcast: one row per calendar year.
    national_means = F.broadcast(
        rates.groupBy("year").agg(F.avg(metric).alias("national"))
    )

    window = Window.partitionBy("provider_id").orderBy("year")
    is_high = stabilize(F.col(metric)) > stabilize(F.col("national"))
    has_next_year = F.lead("year").over(window) == F.col("year") + 1
    fact_count = F.col("fact_count")
    weighted_gap = fact_count * (F.col(metric) - F.col("national"))
    lasting_gap = F.sum(weighted_gap).over(window) / (
        F.sum(fact_count).over(window) + PRIOR_WEIGHT
    )
    return rates.join(national_means, "year").select(
        "provider_id",
        "year",
        metric,
        F.when(has_next_year, F.lead(is_high).over(window)).alias("next_year_high"),
        (weighted_gap / (fact_count + PRIOR_WEIGHT)).alias("recent_gap"),
        lasting_gap.alias("lasting_gap"),
    )
