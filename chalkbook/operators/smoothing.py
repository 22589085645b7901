"""Exponential smoothing over irregularly spaced dates, implemented with window sums."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    lag,
    lit,
    pmod,
    unix_date,
)

from chalkbook.functions.numbers import clip

# Weights below this threshold have no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-60


def with_exponential_smoothing(
    df: DataFrame,
    partition_cols: Sequence[str],
    date_col: str,
    value_col: str,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an exponentially weighted moving average with a daily factor of ``decay``.

    The average starts at the first value. After a gap of g days it is k times the previous average
    plus 1 - k times the new value, where k = decay ** g. Requires one row per partition key and date.

    The recurrence unrolls to a running sum in which each point is scaled by decay to the power of
    its age. To keep the powers finite, days are counted from the start of an epoch, which is long
    enough that everything before the previous epoch has negligible weight.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    epoch_days = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    decay_in_epoch = F.pow(decay, pmod(unix_date(date_col), epoch_days))

    date_window = Window.partitionBy(*partition_cols).orderBy("_epoch", date_col)
    alpha = 1 - coalesce(
        F.pow(decay, datediff(date_col, lag(date_col).over(date_window))), lit(0.0)
    )
    current_epoch_window = (
        Window.partitionBy(*partition_cols, "_epoch")
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_epoch_window = (
        Window.partitionBy(*partition_cols).orderBy("_epoch").rangeBetween(-1, -1)
    )
    carryover = (
        coalesce(F.sum("_term").over(previous_epoch_window), lit(0.0))
        * decay**epoch_days
    )
    smoothed = (F.sum("_term").over(current_epoch_window) + carryover) * decay_in_epoch

    # Clip so that floating-point error cannot push the average outside the range of its inputs.
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_epoch", floor(unix_date(date_col) / epoch_days))
        .withColumns(
            {
                "_low": F.min(value_col).over(cumulative_window),
                "_high": F.max(value_col).over(cumulative_window),
            }
        )
        .withColumn("_term", alpha * col(value_col) / decay_in_epoch)
        .withColumn(output_col, smoothed)
        .select(
            *df.columns,
            clip(col(output_col), col("_low"), col("_high")).alias(output_col)
        )
    )
