"""The reporting calendar and helpers for yyyymmdd date keys."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fiscal year N starts on 1 October, three months before calendar year N.
FISCAL_LEAD_MONTHS = 3


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of years covered by reports.

    Facts outside this range are stored but have no matching row in the date dimension.
    """

    first_year: int = 2018
    last_year: int = 2026

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    def holds(self, date_key: Column) -> Column:
        """Check whether a date key is a valid date within the calendar range.

        This selects the same rows as a join with the date dimension, but avoids the join and lets
        Spark push the range predicate down to the Parquet scan.
        """
        month = month_from_key(date_key)
        days_in_month = F.day(
            F.last_day(F.make_date(year_from_key(date_key), month, F.lit(1)))
        )
        in_year_range = date_key.between(
            self.first_year * 10_000, self.last_year * 10_000 + 9_999
        )
        is_valid_day = (date_key % 100).between(1, days_in_month)
        return in_year_range & F.when(month.between(1, 12), is_valid_day).otherwise(
            False
        )

    def each_day(self) -> Column:
        """Explode the calendar range into one row per day."""
        return F.explode(F.sequence(F.lit(self.first_day), F.lit(self.last_day)))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension."""
        days_df = spark.range(1, numPartitions=1).select(self.each_day().alias("day"))
        return days_df.select(*day_attributes(F.col("day")))

    def months_reached(self, month: Column, window_size: int) -> Column:
        """Explode into month numbers whose trailing ``window_size`` months include ``month``."""
        last_month = F.lit(self.last_year * 12 + 11)
        return F.explode(
            F.sequence(month, F.least(month + (window_size - 1), last_month))
        )


DEFAULT_CALENDAR = Calendar()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal, unaffected by session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_date_key(date_col: Column) -> Column:
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def year_from_key(date_key: Column) -> Column:
    return (date_key / 10_000).cast("int")


def month_from_key(date_key: Column) -> Column:
    return (date_key / 100).cast("int") % 100


def date_from_key(date_key: Column) -> Column:
    """Convert a valid date key to a date."""
    return F.make_date(
        year_from_key(date_key), month_from_key(date_key), date_key % 100
    )


def month_number(year: Column, month: Column) -> Column:
    """Return months since January of year 0, so consecutive months differ by one across years."""
    return year * 12 + month - 1


def year_and_month(month_index: Column) -> list[Column]:
    """Split a month number into ``year`` and ``month`` columns."""
    return [
        (month_index / 12).cast("int").alias("year"),
        (month_index % 12 + 1).alias("month"),
    ]


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def month_name(date_col: Column) -> Column:
    """Return the full English month name for a date."""
    return F.date_format(date_col, "MMMM")


def fiscal_period(date_col: Column) -> list[Column]:
    """Return the ``fiscal_year`` and ``fiscal_quarter`` columns for a date."""
    shifted = F.add_months(date_col, FISCAL_LEAD_MONTHS)
    return [
        F.year(shifted).alias("fiscal_year"),
        F.quarter(shifted).alias("fiscal_quarter"),
    ]


def day_attributes(date_col: Column) -> list[Column]:
    """Return the date dimension columns. Weeks are ISO weeks; Sunday is day 1."""
    return [
        to_date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        F.weekofyear(date_col).alias("week"),
        F.dayofweek(date_col).alias("day_of_week"),
        F.dayname(date_col).alias("day_name"),
        (F.weekday(date_col) >= 5).alias("is_weekend"),
        *fiscal_period(date_col),
    ]
