"""Coverage audits for duplicate hospital names, reporting gaps and late-arriving facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup_join
from wardstar.operators.totals import mean, pooled_mean, aggregate_totals
from wardstar.plans.star import Star


def namesake_hospitals(star: Star) -> DataFrame:
    """Return hospital names shared by multiple providers, with their readmission rate range."""
    rate_col = "readmission_rate"
    rate_totals = aggregate_totals(
        star.having(rate_col).facts, ["hospital_key"], [rate_col]
    )
    return (
        star.hospitals.join(rate_totals, "hospital_key", "left")
        .groupBy("hospital_name")
        .agg(
            F.count("*").alias("provider_count"),
            F.count_distinct("state").alias("state_count"),
            pooled_mean(rate_col).alias("merged_rate"),
            F.min(mean(rate_col)).alias("lowest_rate"),
            F.max(mean(rate_col)).alias("highest_rate"),
        )
        .where(F.col("provider_count") > 1)
    )


def reporting_gaps(star: Star) -> DataFrame:
    """Return the uncovered date ranges between reporting periods for each hospital and measure.

    Periods may be overlapping, nested or duplicated. Only the longest one per start date is kept,
    so a window partition has at most one row per day regardless of the hospital's fact count.
    """
    series_keys = ["hospital_key", "diagnosis_key"]
    periods = (
        star.where(F.col("period_start") <= F.col("period_end"))
        .facts.groupBy(*series_keys, "period_start")
        .agg(F.max("period_end").alias("period_end"))
    )
    window = Window.partitionBy(*series_keys).orderBy("period_start")
    covered_until = F.max("period_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        periods.withColumn("covered_until", covered_until)
        .withColumn("gap_days", F.datediff("period_start", "covered_until") - 1)
        .where(F.col("gap_days") > 0)
    )
    hospitals = star.hospitals.select("hospital_key", "provider_id")
    measures = star.measures.select("diagnosis_key", "measure_id")
    return lookup_join(
        gaps.join(hospitals, "hospital_key"), measures, ["diagnosis_key"]
    ).select(
        "provider_id",
        "measure_id",
        F.date_add("covered_until", 1).alias("gap_start"),
        F.date_sub("period_start", 1).alias("gap_end"),
        "gap_days",
    )


def reporting_delays(star: Star) -> DataFrame:
    """Return the p50, p90 and maximum delay in days from period end to fact load.

    Results are grouped by measure category and period-end year, and indicate when metrics can be
    considered final. The percentiles are exact and computed from a histogram of delay days.
    """
    group_cols = ["category", "year"]
    delays = (
        star.having("period_end")
        .with_measures("category")
        .deriving(
            year=F.year("period_end"),
            delay=F.datediff(F.col("loaded_at").cast("date"), "period_end"),
        )
    )
    window = Window.partitionBy(*group_cols)
    histogram = (
        delays.facts.groupBy(*group_cols, "delay")
        .count()
        .withColumn("loaded", F.sum("count").over(window.orderBy("delay")))
        .withColumn("fact_count", F.sum("count").over(window))
    )

    def delay_percentile(percent: int) -> Column:
        meets_percentile = F.col("loaded") * 100 >= F.col("fact_count") * percent
        return F.min(F.when(meets_percentile, F.col("delay")))

    return histogram.groupBy(*group_cols, "fact_count").agg(
        delay_percentile(50).alias("p50_days"),
        delay_percentile(90).alias("p90_days"),
        delay_percentile(100).alias("max_days"),
    )
