"""Forecast monthly encounter volume one year ahead, for capacity planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.totals import total
from wardstar.operators.winners import first_per_key
from wardstar.plans.star import Star

# Candidate smoothing factors: the weight of the latest year relative to all earlier years.
SMOOTHING_WEIGHTS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def forecast_volume(star: Star, year: int = 2024) -> DataFrame:
    """Forecast each region's monthly volume for ``year`` from prior years, alongside the actuals.

    Long periods are attributed to their first month, so seasonality far outweighs trend.
    Exponential smoothing is therefore applied to each calendar month across years. Each region
    uses the smoothing weight with the lowest forecast error on its own history.
    """
    first_year = star.calendar.first_year
    monthly = star.dated().totals(["region", "year", "month"], "encounter_volume")
    # Each region's map size is bounded by the number of months in the calendar.
    entry = F.struct(F.col("year") * 100 + F.col("month"), total("encounter_volume"))
    volume_by_month = F.map_from_entries(F.collect_list(entry))
    regions = (
        monthly.where(F.col("year") <= year)
        .groupBy("region")
        .agg(volume_by_month.alias("volumes"), F.min("year").alias("since"))
        .where(F.col("since") < year)
    )

    def get_volume(year_col: Column) -> Column:
        return F.coalesce(
            F.try_element_at("volumes", year_col * 100 + F.col("month")), F.lit(0)
        )

    def update_state(acc: Column, next_year: Column) -> Column:
        error = get_volume(next_year) - acc["level"]
        return _smoothing_state(
            acc["level"] + F.col("weight") * error, acc["error"] + F.abs(error)
        )

    later_years = F.lit(list(range(first_year + 1, year))).cast("array<int>")
    initial_state = _smoothing_state(
        get_volume(F.lit(first_year)).cast("double"), F.lit(0.0)
    )
    forecast = F.struct(
        F.lit(year).alias("year"),
        "month",
        get_volume(F.lit(year)).alias("actual_encounters"),
        F.greatest("fit.level", F.lit(0.0)).alias("forecast_encounters"),
    )
    candidates = (
        regions.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("weight", F.explode(F.lit(list(SMOOTHING_WEIGHTS))))
        .withColumn("fit", F.aggregate(later_years, initial_state, update_state))
        .groupBy("region", "weight")
        .agg(
            F.sum("fit.error").alias("error"), F.collect_list(forecast).alias("months")
        )
    )
    best_fits = first_per_key(candidates, ["region"], [F.col("error"), F.col("weight")])
    return best_fits.select("region", F.inline("months"))


def _smoothing_state(level: Column, error: Column) -> Column:
    return F.struct(level.alias("level"), error.alias("error"))
