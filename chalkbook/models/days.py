"""Aggregate the workout and weight logs to one row per athlete and date.

At this grain, an athlete's row count is bounded by the number of dates, even for a high-volume shared
account, so per-athlete windows and arrays are safe from skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, unix_date

from chalkbook.functions.numbers import cents, total_volume
from chalkbook.operators.as_of import join_as_of
from chalkbook.schemas import DAY_KEY


def training_days(sets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``set_count``, ``volume_lbs`` and any ``extra_aggs`` per athlete and training date."""
    return sets.groupBy(*DAY_KEY).agg(
        count("*").alias("set_count"), total_volume().alias("volume_lbs"), *extra_aggs
    )


def daily_median_weights(readings: DataFrame) -> DataFrame:
    """Compute the median reading per athlete and date as ``day_weight_lbs``."""
    return readings.groupBy(*DAY_KEY).agg(
        (median(cents("weight_lbs")) / 100).alias("day_weight_lbs")
    )


def with_body_weight(days: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the maximum reading from the athlete's latest weigh-in date on or before each day."""
    weigh_ins = readings.groupBy(*DAY_KEY).agg(
        F.max("weight_lbs").alias("body_weight_lbs"),
        col("logged_date").alias("weighed_on"),
    )
    return join_as_of(days, weigh_ins, ["athlete_id"], "logged_date")


def athlete_date_window() -> WindowSpec:
    """Return a window partitioned by athlete and ordered by date."""
    return Window.partitionBy("athlete_id").orderBy("logged_date")


def with_day_number(days: DataFrame) -> DataFrame:
    """Add ``day_no`` (days since the Unix epoch), the ordering column of ``trailing_days_window``."""
    return days.withColumn("day_no", unix_date("logged_date"))


def trailing_days_window(num_days: int, skip: int = 0) -> WindowSpec:
    """Return a per-athlete window of ``num_days`` calendar days ending ``skip`` days before the current row."""
    return (
        Window.partitionBy("athlete_id")
        .orderBy("day_no")
        .rangeBetween(1 - num_days - skip, -skip)
    )
