"""The tables behind the dashboard's matrix, rankings, tree and drill-through, and its users."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import stabilize
from wardstar.functions.parsing import all_not_null
from wardstar.operators.joins import lookup_join
from wardstar.operators.ranking import rank_top_and_bottom
from wardstar.operators.totals import mean, roll_up_totals, total, aggregate_totals
from wardstar.operators.winners import first_per_key, desc_number_key
from wardstar.plans.reports.measures import (
    HEADLINE_COLUMNS,
    RATE_COLUMN,
    headline_kpi_exprs,
)
from wardstar.plans.star import Star
from wardstar.scratch import materialize


def readmission_matrix(star: Star) -> DataFrame:
    """Each hospital's mean readmission rate, with a column per calendar year and one for all."""
    cells = [
        F.avg(F.when(F.col("year") == year, F.col(RATE_COLUMN))).alias(f"y{year}")
        for year in star.calendar.years
    ]
    facts = star.having(RATE_COLUMN).dated().facts
    lines = facts.groupBy("hospital_key").agg(
        *cells, F.avg(RATE_COLUMN).alias("all_years")
    )
    hospitals = star.hospitals.select("hospital_key", "provider_id", "hospital_name")
    return hospitals.join(lines, "hospital_key").drop("hospital_key")


def cauti_top_bottom(star: Star, size: int = 10) -> DataFrame:
    """The ``size`` hospitals with the highest and with the lowest catheter-infection index."""
    shown = ["provider_id", "hospital_name", "state"]
    hospitals = star.having("cauti_index").dated().hospital_totals(shown, "cauti_index")
    indexed = hospitals.select(
        *shown, stabilize(mean("cauti_index")).alias("avg_cauti")
    )
    return rank_top_and_bottom(indexed, "avg_cauti", "provider_id", size)


def volume_decomposition(star: Star) -> DataFrame:
    """Encounters in total (level 0), by region (1), state (2) and hospital (3), with shares.

    Columns below a node's level are null; ``level`` tells that from a stored null.
    """
    path = ["region", "state", "provider_id"]
    hospitals = star.dated().hospital_totals(path, "encounter_volume")
    leaves = materialize(
        hospitals.select(
            F.lit(3).alias("level"),
            *path,
            total("encounter_volume").alias("encounters"),
        )
    )
    depth = (2 - F.grouping("region") - F.grouping("state")).cast("int")
    branches = materialize(
        leaves.drop("level")
        .rollup("region", "state")
        .agg(depth.alias("level"), F.sum("encounters").alias("encounters"))
    )

    nodes = leaves.unionByName(branches, allowMissingColumns=True).withColumns(
        {
            "parent_level": F.col("level") - 1,
            "parent_region": F.when(F.col("level") > 1, F.col("region")),
            "parent_state": F.when(F.col("level") > 2, F.col("state")),
        }
    )
    parents = branches.toDF(*(f"parent_{name}" for name in branches.columns))
    keys = ["parent_level", "parent_region", "parent_state"]
    share = F.try_divide("encounters", "parent_encounters").alias("share_of_parent")
    return lookup_join(nodes, parents, keys, "left", null_safe=True).select(
        *leaves.columns, share
    )


def hospital_detail(star: Star, *provider_ids: str) -> DataFrame:
    """The monthly volume and mean score, by measure, of the given hospitals or else of all."""
    chosen = F.col("provider_id").isin(*provider_ids) if provider_ids else F.lit(True)
    return _monthly_detail(star, star.hospitals.where(chosen))


def busiest_hospital_detail(star: Star) -> DataFrame:
    """``hospital_detail`` for the hospital with the most encounters in each region."""
    shown = ["region", "provider_id", "hospital_name"]
    volumes = star.dated().with_measures().hospital_totals(shown, "encounter_volume")
    order = [desc_number_key("encounter_volume_sum"), F.col("provider_id")]
    return _monthly_detail(star, first_per_key(volumes, ["region"], order))


def _monthly_detail(star: Star, chosen: DataFrame) -> DataFrame:
    # Once written, the few chosen rows are seen to be small and filter the facts as they are read.
    shown = ["region", "provider_id", "hospital_name"]
    narrowed = replace(
        star, hospitals=materialize(chosen.select("hospital_key", *shown))
    )
    facts = narrowed.dated().with_hospitals(*shown).facts
    months = aggregate_totals(
        facts, [*shown, "diagnosis_key", "year", "month"], ["encounter_volume", "score"]
    )
    return months.join(star.measures, "diagnosis_key").select(
        *shown,
        "measure_id",
        "measure_name",
        "year",
        "month",
        "fact_count",
        total("encounter_volume").alias("total_encounters"),
        mean("score").alias("avg_score"),
    )


def kpis_by_user(star: Star, grants: DataFrame) -> DataFrame:
    """The headline figures that each login sees over the regions granted to it.

    Facts are reduced once, per region and hospital name. The figures are then computed per
    distinct set of regions, so more users with the same grants cost nothing more.
    """
    users = (
        grants.where(all_not_null("user_login"))
        .groupBy("user_login")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
    )
    region_sets = (
        users.select("regions").distinct().withColumn("region", F.explode("regions"))
    )

    by_name = ["region", "hospital_name"]
    hospitals = star.dated().hospital_totals(by_name, *HEADLINE_COLUMNS)
    names = roll_up_totals(hospitals.withColumn("hospital_count", F.lit(1)), by_name)
    seen = lookup_join(names, materialize(region_sets), ["region"])
    figures = (
        roll_up_totals(seen, ["regions", "hospital_name"])
        .groupBy("regions")
        .agg(F.sum("hospital_count").alias("hospital_count"), *headline_kpi_exprs())
    )
    return (
        users.join(figures, "regions", "left")
        .drop("regions")
        .fillna({"hospital_count": 0})
    )
