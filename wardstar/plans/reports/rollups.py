"""Regional rollups for finance and capacity planning, and the precomputed KPI cube."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import (
    fiscal_period,
    month_number,
    month_start,
    year_and_month,
)
from wardstar.operators.totals import sum_totals_exprs, mean, roll_up_totals, total
from wardstar.plans.reports.measures import (
    HEADLINE_COLUMNS,
    RATE_COLUMN,
    headline_kpi_exprs,
)
from wardstar.plans.star import Star


def category_kpis(star: Star) -> DataFrame:
    """Compute hospital and fact counts, encounters and mean KPIs by region, category and year."""
    by = ["region", "category", "year"]
    metric_columns = ("encounter_volume", "score", RATE_COLUMN, "cauti_index")
    hospital_totals = (
        star.dated().with_measures("category").hospital_totals(by, *metric_columns)
    )
    return roll_up_totals(
        hospital_totals.withColumn("hospital_count", F.lit(1)), by
    ).select(
        *by,
        "hospital_count",
        "fact_count",
        total("encounter_volume").alias("total_encounters"),
        mean("score").alias("avg_score"),
        mean(RATE_COLUMN).alias("avg_readmission_rate"),
        mean("cauti_index").alias("avg_cauti_index"),
    )


def fiscal_quarter_kpis(star: Star) -> DataFrame:
    """Compute regional KPIs by fiscal quarter, including fiscal year-to-date encounters.

    The weighted readmission rate weights facts by sample size, using only those with a non-null
    rate and a positive sample size.
    """
    weight = F.when(
        F.col(RATE_COLUMN).isNotNull() & (F.col("sample_size") > 0),
        F.col("sample_size"),
    )
    year, quarter = fiscal_period(month_start(F.col("year"), F.col("month")))
    fiscal_star = star.dated().deriving(
        fiscal_year=year,
        fiscal_quarter=quarter,
        weight=weight,
        weighted_rate=weight * F.col(RATE_COLUMN),
    )
    by = ["region", "fiscal_year", "fiscal_quarter"]
    ytd_window = Window.partitionBy("region", "fiscal_year").orderBy("fiscal_quarter")
    return fiscal_star.totals(by, *HEADLINE_COLUMNS, "weight", "weighted_rate").select(
        *by,
        total("encounter_volume").alias("total_encounters"),
        F.sum(total("encounter_volume"))
        .over(ytd_window)
        .alias("fiscal_ytd_encounters"),
        mean(RATE_COLUMN).alias("avg_readmission_rate"),
        (total("weighted_rate") / total("weight")).alias("weighted_readmission_rate"),
        mean("avg_los_days").alias("avg_los"),
        mean("cauti_index").alias("avg_cauti"),
    )


def kpi_cube(star: Star) -> DataFrame:
    """Compute the headline KPIs for every grouping set of region, hospital type and year.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: region (4), hospital type (2), year (1).
    """
    attributes = ["region", "hospital_type", "hospital_name"]
    yearly = star.dated().hospital_totals([*attributes, "year"], *HEADLINE_COLUMNS)

    # A hospital has one region and type, so it repeats only across years. When year is rolled up,
    # counting only each hospital's first year gives an exact distinct count with a plain sum.
    first_year = F.min("year").over(Window.partitionBy("hospital_key"))
    yearly = yearly.withColumn(
        "first_year_count", (F.col("year") == first_year).cast("int")
    )
    dimensions = ["region", "hospital_type", "year"]
    grouping_sets = [
        [name for bit, name in zip((4, 2, 1), dimensions) if not mask & bit]
        for mask in range(8)
    ]
    grouping_id = (
        F.grouping("region") * 4 + F.grouping("hospital_type") * 2 + F.grouping("year")
    )
    hospital_count = F.when(
        F.grouping("year") == 1, F.sum("first_year_count")
    ).otherwise(F.count("*"))
    name_totals = yearly.groupingSets(
        [[*grouping_set, "hospital_name"] for grouping_set in grouping_sets],
        *dimensions,
        "hospital_name",
    ).agg(
        grouping_id.cast("int").alias("rolled_up"),
        hospital_count.alias("hospitals"),
        *sum_totals_exprs(yearly),
    )
    return name_totals.groupBy("rolled_up", *dimensions).agg(
        F.sum("hospitals").alias("hospital_count"), *headline_kpi_exprs()
    )


def prorated_monthly_volume(star: Star) -> DataFrame:
    """Compute monthly encounters per region, prorating each fact by day over its reporting period.

    Other reports attribute a three-year fact entirely to its first month. Volume outside the
    calendar range is dropped, not reallocated. Facts with identical periods are pre-aggregated
    before being exploded into months.
    """
    start = F.col("period_start")
    end = F.col("period_end")
    clipped_start = F.greatest(start, F.lit(star.calendar.first_day))
    clipped_end = F.least(end, F.lit(star.calendar.last_day))
    overlapping = star.having("encounter_volume").where(
        (start <= end) & (clipped_start <= clipped_end)
    )
    period_totals = overlapping.totals(
        ["region", "period_start", "period_end"], "encounter_volume"
    )

    month_numbers = F.sequence(
        *(
            month_number(F.year(day), F.month(day))
            for day in (clipped_start, clipped_end)
        )
    )
    monthly = period_totals.withColumn("number", F.explode(month_numbers))
    monthly = monthly.select("*", *year_and_month(F.col("number")))
    first_of_month = month_start(F.col("year"), F.col("month"))
    overlap_days = (
        F.datediff(
            F.least(end, F.last_day(first_of_month)), F.greatest(start, first_of_month)
        )
        + 1
    )
    share = overlap_days / (F.datediff(end, start) + 1)
    return monthly.groupBy("region", "year", "month").agg(
        F.sum(total("encounter_volume") * share).alias("prorated_encounters"),
        F.sum("fact_count").alias("fact_count"),
    )
