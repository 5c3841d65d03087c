"""Arithmetic on order counts and monetary amounts, both with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number and propagate it through sums."""
    return F.nanvl(amount, F.lit(None))


def round_amount(amount: Column) -> Column:
    """Round to two decimal places, so that equal amounts compare equal regardless of summation order."""
    return F.rint(amount * 100) / 100 + 0.0  # adding zero normalizes -0.0 to 0.0


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, ignoring null and NaN. Return 0 if no values remain.

    Summing whole hundredths as doubles accumulates no floating-point error, so the result is independent of
    row order, and it is much cheaper than a decimal sum.
    """
    return F.rint(F.coalesce(F.sum(nan_to_null(amount) * 100), F.lit(0.0))) / 100 + 0.0


def whole_count(count: Column) -> Column:
    """Truncate an order count toward zero."""
    return count.try_cast("long")


def average_order_value(spend: Column, orders: Column) -> Column:
    """Return spend per order, or null if there are no orders."""
    return F.try_divide(spend, orders)
