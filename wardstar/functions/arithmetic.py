"""Rounding and relative change calculations shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this precision depend on floating-point summation order.
STABLE_DECIMALS = 9


def stabilize(value: Column) -> Column:
    """Round off floating-point summation error so a double can be compared and ranked."""
    return F.round(value, STABLE_DECIMALS)


def round_stable(value: Column, decimals: int) -> Column:
    """Round half away from zero, giving the same result regardless of partitioning.

    A true mean of 0.285 may evaluate to 0.28499999999999998 on one run but not the next.
    Removing the floating-point error first gives 0.29 in both cases.
    """
    return F.round(stabilize(value), decimals)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide(current - previous, previous)
