"""Cluster similar hospitals into peer groups for fair scorecard comparisons."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.totals import mean, total
from wardstar.plans.star import Star
from wardstar.scratch import materialize


def peer_groups(star: Star, groups: int = 5, seed: int = 7) -> DataFrame:
    """Cluster hospitals by readmission rate, length of stay and log encounter volume.

    Features are standardized first so that none dominates. Hospitals with a missing feature are
    excluded.
    """
    metric_columns = ("encounter_volume", "readmission_rate", "avg_los_days")
    profiles = star.hospital_totals(["provider_id"], *metric_columns).select(
        "provider_id",
        total("encounter_volume").alias("total_encounters"),
        mean("readmission_rate").alias("avg_readmission"),
        mean("avg_los_days").alias("avg_los"),
    )
    profiles = materialize(profiles.dropna().where(F.col("total_encounters") > 0))

    features = [F.col("avg_readmission"), F.col("avg_los"), F.log("total_encounters")]
    stats = profiles.select(
        *(F.array(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    scaled_features = [
        (x - avg) / stddev for x, (avg, stddev) in zip(features, stats) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("peer_group", F.lit(0))

    assembled = profiles.withColumn(
        "position", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        featuresCol="position",
        predictionCol="peer_group",
        k=groups,
        seed=seed,
        tol=0.01,
    )
    return k_means.fit(assembled).transform(assembled).drop("position")
