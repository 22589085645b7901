"""Exact arithmetic on weights and volumes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    nullif,
    shiftleft,
    when,
)

VOLUME_TYPE = "decimal(27,2)"


def exact_mean(total: Column, count: Column, result_type: str) -> Column:
    """Return the mean weight, rounded once to two decimal places (half away from zero), or null if ``count`` is 0.

    Spark's ``avg`` rounds to six places first, so double rounding can be off by 0.01, and its
    decimal division computes 39 places for every row. Only the third place affects the rounding,
    so this uses integer division on thousandths instead.
    """
    thousandths = call_function(
        "div", (total * 1000).cast("long"), nullif(count, lit(0))
    )
    return (thousandths * lit(Decimal("0.001"))).cast(result_type)


def total_volume(volume_col: str = "set_volume_lbs") -> Column:
    """Return an aggregate that sums volume, counting sets with null weight or reps as 0."""
    return coalesce(F.sum(volume_col), lit(0)).cast(VOLUME_TYPE)


def cents(weight_col: str) -> Column:
    """Convert a weight to integer hundredths of a pound."""
    return (col(weight_col) * 100).cast("long")


def pair_sort_key(primary: Column, secondary: Column) -> Column:
    """Pack ``(primary, secondary)`` into a single long sort key, with a null ``secondary`` sorting first.

    ``max_by`` and ``min_by`` can use hash aggregation on this key, whereas a struct makes Spark sort
    the whole input. ``primary`` must fit in 29 bits and ``secondary`` in 32.
    """
    return shiftleft(primary.cast("long"), 34) + coalesce(secondary, lit(-(2**32)))


def round_to_tenth(value: Column) -> Column:
    """Round a double to one decimal place using its exact binary value, with ties to even.

    ``bround`` uses the decimal string representation, so it treats 0.35, which is stored as
    0.3499..., as a tie. Scaling by 16 and by 4 is lossless, which makes the comparison of
    20 times the value with the midpoint exact.
    """
    tenths = floor(value * 10)
    midpoint_diff = (value * 16 - (tenths * 2 + 1)) + value * 4
    should_round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (tenths % 2 != 0))
    return (tenths + should_round_up.cast("int")) / 10


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Divide as doubles without rounding, returning null unless the divisor is positive."""
    return when(divisor > 0, numerator.cast("double") / divisor.cast("double"))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
