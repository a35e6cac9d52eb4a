"""Per-hospital time series for infection control and bed planning.

Facts are pre-aggregated by month or day interval. The calendar bounds the number of these per
hospital regardless of fact volume, so each series can be collected into a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.arithmetic import round_stable
from wardstar.operators.columns import with_pushdown_barrier
from wardstar.operators.joins import lookup_join
from wardstar.plans.reports.scorecards import compute_measure_stats, moment_exprs
from wardstar.plans.star import Star
from wardstar.scratch import materialize

# Demand of at least this fraction of the peak ties with it, so rounding can't shift the peak day.
PEAK_SHARE = 0.999999


def cauti_drift_alerts(
    star: Star, allowance: float = 0.5, limit: float = 4.0
) -> DataFrame:
    """Compute a CUSUM control chart of each hospital's monthly CAUTI index.

    Each month adds its mean z-score, relative to each measure's national mean, minus
    ``allowance``. The sum is floored at zero; when it exceeds ``limit``, it raises an alert and
    resets. Measures with zero variance are excluded.
    """
    month_keys = ["provider_id", "year", "month"]
    cauti_facts = star.having("cauti_index").dated().with_measures().facts
    group_stats = materialize(
        cauti_facts.groupBy("hospital_key", "diagnosis_key", "year", "month")
        .agg(*moment_exprs("cauti_index"))
        .join(star.hospitals.select("hospital_key", "provider_id"), "hospital_key")
    )
    z_score_sum = F.sum(
        F.col("size") * F.try_divide(F.col("mean") - F.col("center"), "deviation")
    )
    monthly = (
        lookup_join(
            group_stats,
            materialize(compute_measure_stats(group_stats)),
            ["diagnosis_key"],
            spread_by=month_keys,
        )
        .groupBy(*month_keys)
        .agg(
            F.sum("size").alias("fact_count"),
            (z_score_sum / F.sum("size")).alias("excess"),
        )
    )
    sorted_months = F.sort_array(
        F.collect_list(F.struct("year", "month", "fact_count", "excess"))
    )
    series = monthly.groupBy("provider_id").agg(sorted_months.alias("months"))

    def append_cusum(acc: Column, next_month: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        total = (
            F.when(previous <= limit, previous).otherwise(0.0)
            + next_month["excess"]
            - allowance
        )
        return F.array_append(acc, round_stable(F.greatest(total, F.lit(0.0)), 6))

    cusums = F.aggregate("months", F.array().cast("array<double>"), append_cusum).alias(
        "cusum"
    )
    chart_points = series.select(
        "provider_id", F.inline(F.arrays_zip("months", cusums))
    )
    is_alert = (F.col("cusum") > limit).alias("is_alert")
    return chart_points.select("provider_id", "months.*", "cusum", is_alert).drop(
        "excess"
    )


def peak_bed_demand(star: Star) -> DataFrame:
    """Compute covered days, bed days, and mean and peak bed demand per hospital and calendar year.

    Each fact's bed days (encounters times mean length of stay) are prorated evenly over its period.
    Demand can only peak on an interval's start day and is recomputed for each such day, because a
    running total would propagate the rounding error of one very large stay to all later days.
    """
    intervals = _build_occupancy_intervals(star)
    yearly = intervals.groupBy("hospital_key", "year").agg(
        F.sort_array(F.collect_list(F.struct("opens", "closes", "beds"))).alias(
            "spans"
        ),
        F.sum(F.col("beds") * (F.col("closes") - F.col("opens") + 1)).alias("bed_days"),
    )

    def compute_daily_demand(day: Column) -> Column:
        def add_beds(acc: Column, interval: Column) -> Column:
            covers_day = day.between(interval["opens"], interval["closes"])
            return F.when(covers_day, acc + interval["beds"]).otherwise(acc)

        return F.struct(
            day.alias("day"), F.aggregate("spans", F.lit(0.0), add_beds).alias("beds")
        )

    def add_covered_days(acc: Column, interval: Column) -> Column:
        covered_days = acc[0]
        prev_end = F.greatest(acc[1], interval["opens"] - 1)
        new_end = F.greatest(prev_end, interval["closes"])
        return F.array(covered_days + new_end - prev_end, new_end)

    yearly = yearly.withColumn(
        "demands", F.transform(F.array_distinct("spans.opens"), compute_daily_demand)
    )
    yearly = with_pushdown_barrier(yearly, "demands").withColumns(
        {
            "covered_days": F.aggregate("spans", F.lit([0, 0]), add_covered_days)[0],
            "peak_beds": F.array_max("demands.beds"),
        }
    )
    peaks = F.filter(
        "demands", lambda demand: demand["beds"] >= PEAK_SHARE * F.col("peak_beds")
    )
    hospitals = star.hospitals.select("hospital_key", "provider_id")
    return hospitals.join(
        yearly.select(
            "hospital_key",
            "year",
            "covered_days",
            "bed_days",
            (F.col("bed_days") / F.col("covered_days")).alias("avg_beds"),
            "peak_beds",
            F.date_add(_date_in_year("year", 1, 1), peaks[0]["day"] - 1).alias(
                "peak_day"
            ),
        ),
        "hospital_key",
    ).drop("hospital_key")


def _build_occupancy_intervals(star: Star) -> DataFrame:
    """Return occupied beds per hospital, year and day-of-year interval (1-based, inclusive)."""
    start = F.col("period_start")
    end = F.col("period_end")
    volume = F.col("encounter_volume")
    avg_los = F.col("avg_los_days")
    clipped_start = F.greatest(start, F.lit(star.calendar.first_day))
    clipped_end = F.least(end, F.lit(star.calendar.last_day))
    facts = star.where(
        (volume > 0) & (avg_los > 0) & (start <= end) & (clipped_start <= clipped_end)
    ).facts
    return (
        facts.withColumn(
            "year", F.explode(F.sequence(F.year(clipped_start), F.year(clipped_end)))
        )
        .groupBy(
            "hospital_key",
            "year",
            F.dayofyear(F.greatest(start, _date_in_year("year", 1, 1))).alias("opens"),
            F.dayofyear(F.least(end, _date_in_year("year", 12, 31))).alias("closes"),
        )
        .agg(F.sum(volume * avg_los / (F.datediff(end, start) + 1)).alias("beds"))
    )


def _date_in_year(year_column: str, month: int, day: int) -> Column:
    return F.make_date(year_column, F.lit(month), F.lit(day))
