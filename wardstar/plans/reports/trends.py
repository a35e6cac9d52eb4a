"""Trend and ranking reports for analysts.

"Previous" means the previous period that has facts, so these reports skip gaps in the data, whereas
the dashboard's ``measures`` use calendar periods. All window functions run over pre-aggregated
totals, with at most one row per calendar month or per measure in each partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import relative_change, round_stable, stabilize
from wardstar.functions.clinical import INFECTION, READMISSION
from wardstar.functions.dates import month_name, month_start
from wardstar.operators.totals import mean, roll_up_totals, total
from wardstar.plans.star import Star


def _month_name() -> Column:
    return month_name(month_start(F.col("year"), F.col("month"))).alias("month_name")


def readmission_yoy_by_state(star: Star) -> DataFrame:
    """Compute each state's yearly readmission rate and its percent change using unrounded means."""
    readmissions = star.dated().in_category(READMISSION)
    yearly = readmissions.totals(["state", "year"], "readmission_rate", "sample_size")
    rate = mean("readmission_rate")
    prev_rate = F.lag(rate).over(Window.partitionBy("state").orderBy("year"))
    return yearly.select(
        "state",
        "year",
        round_stable(rate, 2).alias("avg_readmission_rate"),
        total("sample_size").alias("total_cases"),
        round_stable(prev_rate, 2).alias("prev_year_rate"),
        round_stable(relative_change(rate, prev_rate) * 100, 2).alias("yoy_change_pct"),
    ).orderBy(F.asc_nulls_last("state"), "year")


def los_top_measures(star: Star, size: int = 10) -> DataFrame:
    """Return the top ``size`` measures by mean length of stay per hospital type, ignoring dates.

    Measures with the same name are combined. Null means rank first so that missing data stands out.
    """
    measure_totals = star.totals(
        ["hospital_type", "diagnosis_key"], "avg_los_days", "sample_size"
    )
    with_names = measure_totals.join(
        star.measures.select("diagnosis_key", "measure_name"), "diagnosis_key"
    )
    avg_los = mean("avg_los_days")
    rank_window = Window.partitionBy("hospital_type").orderBy(
        stabilize(avg_los).desc_nulls_first(), F.asc_nulls_last("measure_name")
    )
    return (
        roll_up_totals(with_names, ["hospital_type", "measure_name"])
        .select(
            "hospital_type",
            "measure_name",
            round_stable(avg_los, 1).alias("avg_los"),
            total("sample_size").alias("total_cases"),
            F.row_number().over(rank_window).alias("los_rank"),
        )
        .where(F.col("los_rank") <= size)
        .orderBy(F.asc_nulls_last("hospital_type"), "los_rank")
    )


def cauti_rolling_avg(star: Star, months: int = 3) -> DataFrame:
    """Compute each state's monthly CAUTI index and rolling average over ``months`` reported months.

    A month with infection facts but a null index occupies a row in the window frame without
    contributing to the average.
    """
    monthly = (
        star.dated()
        .in_category(INFECTION)
        .totals(["state", "year", "month"], "cauti_index")
    )
    monthly_index = mean("cauti_index")
    rolling_window = (
        Window.partitionBy("state").orderBy("year", "month").rowsBetween(1 - months, 0)
    )
    return monthly.select(
        "state",
        "year",
        "month",
        _month_name(),
        round_stable(monthly_index, 3).alias("monthly_cauti"),
        round_stable(F.avg(monthly_index).over(rolling_window), 3).alias(
            f"rolling_{months}m_avg"
        ),
    ).orderBy(F.asc_nulls_last("state"), "year", "month")


def volume_mom_growth(star: Star) -> DataFrame:
    """Compute monthly encounters per region and percent growth over the previous reported month."""
    monthly = star.dated().totals(["region", "year", "month"], "encounter_volume")
    volume = total("encounter_volume")
    prev_volume = F.lag(volume).over(
        Window.partitionBy("region").orderBy("year", "month")
    )
    return monthly.select(
        "region",
        "year",
        "month",
        _month_name(),
        volume.alias("total_encounters"),
        prev_volume.alias("prev_month_encounters"),
        round_stable(relative_change(volume, prev_volume) * 100, 1).alias(
            "mom_growth_pct"
        ),
    ).orderBy(F.asc_nulls_last("region"), "year", "month")


def kpi_restatement_by_load(star: Star) -> DataFrame:
    """Compute each year's KPIs as of each load month, showing the effect of late-arriving facts."""
    with_load_month = star.dated().deriving(
        load_month=F.trunc(F.col("loaded_at").cast("date"), "month")
    )
    load_totals = with_load_month.totals(
        ["year", "load_month"], "encounter_volume", "readmission_rate"
    )

    def running_total(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("year").orderBy("load_month"))

    rate = F.try_divide(
        running_total("readmission_rate_sum"), running_total("readmission_rate_count")
    )
    return load_totals.select(
        "year",
        "load_month",
        F.col("fact_count").alias("facts_added"),
        running_total("fact_count").alias("facts_known"),
        running_total("encounter_volume_sum").alias("total_encounters"),
        rate.alias("avg_readmission_rate"),
    )
