"""Dashboard measures. Callers filter the star schema and pass the grouping columns as ``by``.

The readmission measure is a mean of means that weights hospital names equally, so it is
non-additive and can't be rolled up from a view. Sums and counts are kept per name and divided last.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import relative_change, round_stable
from wardstar.functions.dates import month_number, year_and_month
from wardstar.operators.totals import mean, pooled_mean, total
from wardstar.plans.star import Star

RATE_COLUMN = "readmission_rate"
HEADLINE_COLUMNS = (RATE_COLUMN, "avg_los_days", "cauti_index", "encounter_volume")


def headline_kpi_exprs() -> list[Column]:
    """Return aggregate expressions for the four headline KPIs over per-hospital-name totals."""
    return [
        (F.avg(mean(RATE_COLUMN)) * 100).alias("readmission_pct"),
        pooled_mean("avg_los_days").alias("avg_los"),
        pooled_mean("cauti_index").alias("avg_cauti"),
        F.sum(total("encounter_volume")).alias("total_encounters"),
    ]


def headline_kpis(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute readmission percentage, mean length of stay, CAUTI index and encounters per group."""
    name_totals = star.dated().totals([*by, "hospital_name"], *HEADLINE_COLUMNS)
    return name_totals.groupBy(*by).agg(*headline_kpi_exprs())


def avg_readmission(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean readmission rate per hospital name, then average across names."""
    name_totals = (
        star.having(RATE_COLUMN).dated().totals([*by, "hospital_name"], RATE_COLUMN)
    )
    return name_totals.groupBy(*by).agg(
        F.avg(mean(RATE_COLUMN)).alias("avg_readmission_rate"),
        F.count("*").alias("name_count"),
    )


def readmission_by_year(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute the yearly readmission measure and its change from the previous calendar year."""
    rate = F.col("avg_readmission_rate")
    # Emit each rate twice: as the current value for its year and the prior value for the next.
    year_entries = F.array(
        F.struct(F.col("year"), rate.alias("own"), F.lit(None).alias("prior")),
        F.struct(
            (F.col("year") + 1).alias("year"),
            F.lit(None).alias("own"),
            rate.alias("prior"),
        ),
    )
    yearly_rates = (
        avg_readmission(star, [*by, "year"])
        .select(*by, F.inline(year_entries))
        .groupBy(*by, "year")
        .agg(
            F.max("own").alias("avg_readmission_rate"),
            F.max("prior").alias("prior_year_rate"),
        )
    )
    change = relative_change(rate, F.col("prior_year_rate"))
    return yearly_rates.where(rate.isNotNull()).withColumn(
        "change_ratio", round_stable(change, 6)
    )


def readmission_year_to_date(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compare each month's year-to-date readmission measure with that month's rate a year earlier.

    A hospital name with no facts in a month still counts toward the year-to-date (YTD) value, so
    its running mean is forward-filled until its next reported month.
    """
    monthly = (
        star.having(RATE_COLUMN)
        .dated()
        .totals([*by, "hospital_name", "year", "month"], RATE_COLUMN)
    )
    ytd_window = Window.partitionBy(*by, "hospital_name", "year").orderBy("month")
    ytd_rates = monthly.select(
        *by,
        "year",
        "month",
        mean(RATE_COLUMN).alias("month_rate"),
        (
            F.sum(total(RATE_COLUMN)).over(ytd_window)
            / F.sum("fact_count").over(ytd_window)
        ).alias("to_date"),
        F.lead("month", default=13).over(ytd_window).alias("next_report"),
    )

    # Each row supplies the YTD value until the next report, and the prior value 12 months later.
    fill_offsets = F.sequence(F.lit(0), F.col("next_report") - F.col("month") - 1)
    is_prior = F.col("months_later") == 12
    target_month = month_number(F.col("year"), F.col("month")) + F.col("months_later")
    comparison = (
        ytd_rates.withColumn(
            "months_later", F.explode(F.array_append(fill_offsets, 12))
        )
        .groupBy(*by, target_month.alias("target"))
        .agg(
            F.avg(F.when(~is_prior, F.col("to_date"))).alias("current_ytd"),
            F.avg(F.when(is_prior, F.col("month_rate"))).alias("prior_period"),
        )
    )
    change = relative_change(F.col("current_ytd"), F.col("prior_period"))
    return comparison.select(
        *by,
        *year_and_month(F.col("target")),
        "current_ytd",
        "prior_period",
        round_stable(change, 6).alias("change_ratio"),
    ).where(F.col("year") <= star.calendar.last_year)


def rolling_cauti(star: Star, by: Sequence[str] = (), months: int = 3) -> DataFrame:
    """Compute the monthly CAUTI index and its trailing average over ``months`` calendar months.

    All facts in a window are weighted equally. A month with no facts still gets a row if its
    window is non-empty. ``fact_count`` is the number of facts in the window.
    """
    monthly = (
        star.having("cauti_index").dated().totals([*by, "year", "month"], "cauti_index")
    )
    fact_month = month_number(F.col("year"), F.col("month"))
    monthly_index = F.when(F.col("window_end") == fact_month, mean("cauti_index"))
    windows = (
        monthly.withColumn(
            "window_end", star.calendar.months_reached(fact_month, months)
        )
        .groupBy(*by, "window_end")
        .agg(
            F.max(monthly_index).alias("monthly_index"),
            pooled_mean("cauti_index").alias("rolling_index"),
            F.sum("fact_count").alias("fact_count"),
        )
    )
    return windows.select(
        *by,
        *year_and_month(F.col("window_end")),
        "monthly_index",
        "rolling_index",
        "fact_count",
    )


def yearly_measures(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute year-end values of the three dashboard measures, plus total encounters per year.

    The measures are the average readmission rate, its change from the previous calendar year, and
    the CAUTI index for October to December.
    """
    with_q4_cauti = star.dated().deriving(
        late_cauti=F.when(F.col("month") >= 10, F.col("cauti_index"))
    )
    name_totals = with_q4_cauti.totals(
        [*by, "year", "hospital_name"], RATE_COLUMN, "late_cauti", "encounter_volume"
    )
    yearly = name_totals.groupBy(*by, "year").agg(
        F.avg(mean(RATE_COLUMN)).alias("avg_readmission_rate"),
        pooled_mean("late_cauti").alias("cauti_rolling_3m"),
        F.sum(total("encounter_volume")).alias("total_encounters"),
    )
    rate = F.col("avg_readmission_rate")
    prior_rate = F.max(rate).over(
        Window.partitionBy(*by).orderBy("year").rangeBetween(-1, -1)
    )
    change = round_stable(relative_change(rate, prior_rate), 6).alias("change_ratio")
    return yearly.select(
        *by, "year", rate, change, "cauti_rolling_3m", "total_encounters"
    )


def yearly_measures_by_attributes(star: Star, columns: Sequence[str]) -> DataFrame:
    """Compute ``yearly_measures`` by each given hospital string column in one fact table scan."""
    groupings = [
        F.struct(F.lit(name).alias("grouped_by"), F.col(name).alias("group_value"))
        for name in columns
    ]
    hospitals = star.hospitals.select(
        "hospital_key", "hospital_name", F.inline(F.array(*groupings))
    )
    return yearly_measures(
        replace(star, hospitals=hospitals), ["grouped_by", "group_value"]
    )
