"""Body-weight trend: rolling average and change between readings."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from chalkbook.functions.numbers import exact_mean
from chalkbook.operators.ordered import with_lookback_columns
from chalkbook.rules import DEFAULT_RULES, Rules


def daily_weight(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``row_no``, the rolling average and the change from the previous reading to each reading.

    The average covers a fixed number of readings, not days. Readings on the same date are not
    aggregated; they are ordered by ascending weight, then by ``entry_id`` if present.
    """

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - rules.trend_readings, 0)
        total = F.sum("weight_lbs").over(rolling_window)
        count = F.count("*").over(rolling_window)
        return {
            "weight_7day_avg_lbs": exact_mean(total, count, "decimal(6,2)"),
            "weight_change_lbs": col("weight_lbs") - lag("weight_lbs").over(window),
        }

    order_cols = [
        name
        for name in ("logged_date", "weight_lbs", "entry_id")
        if name in readings.columns
    ]
    return with_lookback_columns(
        readings,
        ["athlete_id"],
        order_cols,
        trend_lookback_rows(rules),
        build_trend_columns,
    )


def trend_lookback_rows(rules: Rules = DEFAULT_RULES) -> int:
    """Return the number of preceding readings needed to compute a trend row."""
    return max(rules.trend_readings - 1, 1)
