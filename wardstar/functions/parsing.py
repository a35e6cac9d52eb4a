"""Parse raw source text: missing-value markers, numbers, dates and field names.

Spark's casts accept values outside the source formats (``1d``, ``NaN``, signed years), so each
cast is guarded by a regex. Invalid text becomes null instead of raising an error.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for missing values. Matching is exact and case-sensitive.
MISSING_MARKERS = ("Not Available", "N/A", "")

_NUMBER = r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def is_missing_marker(text: Column) -> Column:
    """Check whether the text is one of the source's missing-value markers."""
    return text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_missing_marker(text), text)


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, allowing surrounding spaces."""
    number = F.when(text.rlike(_NUMBER), text).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def whole_number(number: Column) -> Column:
    """Round a double half away from zero and cast it to long, returning null on overflow."""
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63), F.round(number).cast("long")
    )


def parse_date(text: Column) -> Column:
    """Parse a month/day/year date with a four-digit year, returning null if it is invalid."""
    # Casting year-month-day text is several times faster than parsing with a format.
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_month_day = F.concat(F.substring(text, -4, 4), F.lit("-"), month_day)
    return F.when(text.rlike(_MONTH_DAY_YEAR), year_month_day.try_cast("date"))


def normalize_name(name: Column) -> Column:
    """Uppercase a field name and replace spaces and hyphens with underscores, without trimming."""
    underscore = F.lit("_")
    return F.upper(
        F.replace(F.replace(name, F.lit(" "), underscore), F.lit("-"), underscore)
    )
