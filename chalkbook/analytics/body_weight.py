"""Body-weight time series: rolling averages, exponential smoothing and phase segmentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    regr_slope,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from chalkbook.functions.numbers import exact_mean
from chalkbook.models.days import (
    daily_median_weights,
    athlete_date_window,
    trailing_days_window,
)
from chalkbook.operators.segmentation import assign_segments
from chalkbook.operators.smoothing import with_exponential_smoothing
from chalkbook.schemas import DAY_KEY


def calendar_weight_avg(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Return the trailing ``window_days`` average weight for each date with a reading in its window."""

    def zero_on_filled_dates(col_name: str) -> Column:
        return when(col("days_on") == 0, col(col_name)).otherwise(0)

    gap_days = datediff(lead("logged_date").over(athlete_date_window()), "logged_date")
    rolling_count = F.sum("day_readings").over(trailing_days_window(window_days))
    return (
        readings.groupBy(*DAY_KEY)
        .agg(count("*").alias("day_readings"), F.sum("weight_lbs").alias("day_total"))
        .withColumn("days_to_fill", least(gap_days, lit(window_days)))
        .withColumn("days_on", explode(sequence(lit(0), col("days_to_fill") - 1)))
        .withColumn("day_no", unix_date("logged_date") + col("days_on"))
        .withColumns(
            {
                col_name: zero_on_filled_dates(col_name)
                for col_name in ("day_readings", "day_total")
            }
        )
        .select(
            "athlete_id",
            date_from_unix_date("day_no").alias("calendar_date"),
            "day_readings",
            rolling_count.alias("week_readings"),
            exact_mean(
                F.sum("day_total").over(trailing_days_window(window_days)),
                rolling_count,
                "decimal(6,2)",
            ).alias("week_avg_lbs"),
        )
    )


def smoothed_weight(readings: DataFrame, daily_decay: float = 0.9) -> DataFrame:
    """Return daily median weights with an exponentially smoothed trend that decays per elapsed day."""
    return with_exponential_smoothing(
        daily_median_weights(readings),
        ["athlete_id"],
        "logged_date",
        "day_weight_lbs",
        daily_decay,
        "trend_lbs",
    )


def weight_phases(
    readings: DataFrame, min_points: int = 14, phase_penalty: float = 20.0
) -> DataFrame:
    """Segment each athlete's daily weights into phases of steady gain, loss or maintenance.

    The segmentation minimizes the squared error of a piecewise linear fit, plus
    ``phase_penalty`` per phase.
    """
    epoch_day = unix_date("logged_date").alias("day")
    points = sort_array(
        collect_list(struct(epoch_day, col("day_weight_lbs").alias("weight")))
    )
    return (
        daily_median_weights(readings)
        .groupBy("athlete_id")
        .agg(points.alias("points"))
        .select("athlete_id", "points.day", "points.weight")
        .withColumn(
            "phase_no",
            assign_segments(col("day"), col("weight"), min_points, phase_penalty),
        )
        .select("athlete_id", inline(arrays_zip("day", "weight", "phase_no")))
        .groupBy("athlete_id", "phase_no")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_date"),
            date_from_unix_date(F.max("day")).alias("last_date"),
            count("*").alias("point_count"),
            (regr_slope("weight", "day") * 7).alias("lbs_per_week"),
        )
    )
