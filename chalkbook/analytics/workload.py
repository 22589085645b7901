"""Training workload aggregated by day, week, block and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    when,
)

from chalkbook.functions.dates import month_start, week_start
from chalkbook.functions.numbers import (
    VOLUME_TYPE,
    exact_mean,
    safe_divide,
    total_volume,
)
from chalkbook.models.days import (
    athlete_date_window,
    trailing_days_window,
    training_days,
    with_body_weight,
    with_day_number,
)
from chalkbook.operators.relational import union_all
from chalkbook.schemas import DAY_KEY

_ROLLUP_LEVELS = {
    "exercise": ("month_start", "day_type", "exercise"),
    "day_type": ("month_start", "day_type"),
    "month": ("month_start",),
    "total": (),
}


def weekly_digest(sets: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize each athlete's calendar weeks (Monday to Sunday), with week-over-week changes."""
    weekly_totals = (
        union_all([training_days(sets), readings])
        .groupBy("athlete_id", week_start("logged_date").alias("week_start"))
        .agg(
            count("set_count").alias("training_days"),
            coalesce(F.sum("set_count"), lit(0)).alias("set_count"),
            total_volume("volume_lbs").alias("volume_lbs"),
            exact_mean(F.sum("weight_lbs"), count("weight_lbs"), "decimal(6,2)").alias(
                "avg_weight_lbs"
            ),
        )
    )
    week_window = Window.partitionBy("athlete_id").orderBy("week_start")

    def lag_one_week(col_name: str) -> Column:
        is_consecutive = (
            datediff("week_start", lag("week_start").over(week_window)) == 7
        )
        return when(is_consecutive, lag(col_name).over(week_window))

    return weekly_totals.withColumns(
        {
            "volume_change_lbs": col("volume_lbs")
            - coalesce(lag_one_week("volume_lbs"), lit(0)),
            "weight_change_lbs": col("avg_weight_lbs") - lag_one_week("avg_weight_lbs"),
        }
    )


def workload_ratio(sets: DataFrame) -> DataFrame:
    """Compute each training day's acute:chronic workload ratio: 7-day volume over the 28-day weekly mean.

    The ratio is null until the athlete's log spans four weeks.
    """
    cumulative_window = Window.partitionBy("athlete_id").orderBy("day_no")
    load_ratio = safe_divide(col("volume_7d_lbs") * 4, col("volume_28d_lbs"))
    return (
        with_day_number(training_days(sets))
        .select(
            *DAY_KEY,
            col("volume_lbs").alias("day_volume_lbs"),
            *(
                F.sum("volume_lbs")
                .over(trailing_days_window(days))
                .cast(VOLUME_TYPE)
                .alias(f"volume_{days}d_lbs")
                for days in (7, 28)
            ),
            (col("day_no") - F.min("day_no").over(cumulative_window) + 1).alias(
                "days_spanned"
            ),
        )
        .withColumn("load_ratio", when(col("days_spanned") >= 28, load_ratio))
        .drop("days_spanned")
    )


def bodyweight_volume(sets: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute daily volume, counting reps logged with weight 0 at the last known body weight."""
    bodyweight_reps = coalesce(F.sum(when(col("weight_lbs") == 0, col("reps"))), lit(0))
    volume_adjustment = coalesce(
        col("bodyweight_reps") * col("body_weight_lbs"), lit(0)
    )
    return with_body_weight(
        training_days(sets, bodyweight_reps.alias("bodyweight_reps")), readings
    ).select(
        *DAY_KEY,
        col("volume_lbs").alias("logged_volume_lbs"),
        "bodyweight_reps",
        "body_weight_lbs",
        (col("volume_lbs") + volume_adjustment).alias("adjusted_volume_lbs"),
    )


def training_blocks(sets: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each athlete's training days into blocks separated by gaps of over ``max_gap_days``."""
    gap_days = datediff("logged_date", lag("logged_date").over(athlete_date_window()))
    return (
        training_days(sets)
        .withColumn("layoff_days", when(gap_days > max_gap_days, gap_days))
        .withColumn("block_no", count("layoff_days").over(athlete_date_window()) + 1)
        .groupBy("athlete_id", "block_no")
        .agg(
            F.min("logged_date").alias("first_date"),
            F.max("logged_date").alias("last_date"),
            count("*").alias("training_days"),
            F.sum("set_count").alias("set_count"),
            total_volume("volume_lbs").alias("volume_lbs"),
            F.max("layoff_days").alias("layoff_days"),
        )
    )


def volume_rollup(sets: DataFrame) -> DataFrame:
    """Roll up exact totals over all athletes by month, day type and exercise, with subtotals by ``grain``.

    A built-in rollup with two distinct counts would expand every row twelve times. Instead, each level
    is aggregated per athlete from the next finer level, tracking the days of the month in a bitmask.
    """
    total_aggs = [
        F.sum("set_count").alias("set_count"),
        total_volume("volume_lbs").alias("volume_lbs"),
    ]
    athlete_totals = sets.withColumns(
        {
            "month_start": month_start("logged_date"),
            "day_bits": expr("shiftleft(1L, day(logged_date))"),
            "set_count": lit(1),
            "volume_lbs": col("set_volume_lbs"),
        }
    )
    levels = []
    for grain, group_cols in _ROLLUP_LEVELS.items():
        day_count = (
            bit_count(bit_or("day_bits"))
            if "month_start" in group_cols
            else F.sum(bit_count("day_bits"))
        )
        athlete_totals = athlete_totals.groupBy("athlete_id", *group_cols).agg(
            *total_aggs, day_count.alias("days"), bit_or("day_bits").alias("day_bits")
        )
        level_totals = athlete_totals.groupBy(
            lit(grain).alias("grain"), *group_cols
        ).agg(
            *total_aggs,
            count("*").alias("athlete_count"),
            F.sum("days").alias("training_days"),
        )
        levels.append(level_totals)
    return union_all(levels).select(
        "grain",
        *_ROLLUP_LEVELS["exercise"],
        "set_count",
        "athlete_count",
        "training_days",
        "volume_lbs",
    )
