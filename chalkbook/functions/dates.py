"""Date arithmetic that is independent of time zone settings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    minute,
    month,
    pmod,
    trunc,
    year,
)


def week_start(date_col: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to the number of months since January of year 0."""
    return year(date_col) * 12 + month(date_col) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert an index from ``to_month_index`` to the first day of that month."""
    return make_date(floor(month_index / 12), pmod(month_index, 12) + 1, lit(1))


def count_weekdays(
    start_date: Column, end_date: Column, weekdays: Iterable[int]
) -> Column:
    """Count the dates from ``start_date`` to ``end_date`` inclusive that fall on ``weekdays`` (Monday is 0)."""
    offsets = (pmod(int(weekday) - F.weekday(start_date), 7) for weekday in weekdays)
    return sum(
        (
            floor((datediff(end_date, start_date) - offset) / 7) + 1
            for offset in offsets
        ),
        lit(0).cast("long"),
    )


def floor_to_interval(timestamp_col: str, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``minutes`` since midnight.

    ``date_trunc`` would convert through the session time zone, shifting timestamps in the DST gap.
    """
    minute_of_day = hour(timestamp_col) * 60 + minute(timestamp_col)
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
