"""Plateau detection, staleness history and progress rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from chalkbook.functions.dates import from_month_index, to_month_index
from chalkbook.functions.display import urgency_band
from chalkbook.models.progress import with_progress
from chalkbook.models.sessions import series_window
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import SERIES_KEY


def plateau_runs(sessions: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find runs of at least ``min_sessions`` consecutive sessions without progress in each series."""
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    # Gaps and islands: the running count of sessions with progress is constant within a plateau.
    plateau_cols = {
        "gains_before": count_if("made_progress").over(cumulative_window),
        "is_last": lead("logged_date").over(series_window()).isNull(),
    }
    run_no = (
        row_number()
        .over(Window.partitionBy(*SERIES_KEY).orderBy("gains_before"))
        .cast("long")
    )
    return (
        with_progress(sessions)
        .withColumns(plateau_cols)
        .filter("NOT made_progress")
        .groupBy(*SERIES_KEY, "gains_before")
        .agg(
            F.min("logged_date").alias("first_date"),
            F.max("logged_date").alias("last_date"),
            count("*").alias("session_count"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("session_count") >= min_sessions)
        .select(
            *SERIES_KEY,
            run_no.alias("run_no"),
            "first_date",
            "last_date",
            "session_count",
            "ongoing",
        )
    )


def staleness_history(
    sessions: DataFrame, start_date: date, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each athlete's series by urgency band at every month end from ``start_date`` to ``end_date``.

    Each progress date stays the latest until the next one, so it is exploded to only the month
    ends in that interval. This avoids recomputing the report for each month.
    """
    progress_intervals = (
        with_progress(sessions)
        .filter("made_progress")
        .withColumn("next_progress", lead("logged_date").over(series_window()))
    )
    first_month = greatest(
        to_month_index("logged_date"), to_month_index(lit(start_date))
    )
    last_month = least(
        to_month_index("next_progress") - 1, to_month_index(lit(end_date))
    )
    days_since_progress = datediff("month_end", "logged_date")
    return (
        progress_intervals.filter(first_month <= last_month)
        .withColumn("month", explode(sequence(first_month, last_month)))
        .withColumn("month_end", last_day(from_month_index(col("month"))))
        .withColumn("band", urgency_band(days_since_progress, rules))
        .groupBy("athlete_id", "month_end")
        .agg(
            *(
                count_if(col("band") == band).alias(f"{band}_series")
                for band in ("fresh", "warning", "stale")
            ),
            F.max(days_since_progress).alias("longest_days"),
        )
    )


def rest_and_progress(sessions: DataFrame, max_rest_days: int = 14) -> DataFrame:
    """Compute the progress rate by exercise and number of rest days.

    Rests longer than ``max_rest_days`` are bucketed as ``max_rest_days + 1``. Sessions without a
    previous weight are excluded because they count as progress by default.
    """
    rest_days = datediff("logged_date", lag("logged_date").over(series_window()))
    return (
        with_progress(
            sessions.withColumn("rest_days", least(rest_days, lit(max_rest_days + 1)))
        )
        .filter("prev_weight IS NOT NULL")
        .groupBy("exercise", "rest_days")
        .agg(
            count("*").alias("session_count"),
            count_if("made_progress").alias("progressed_count"),
        )
        .withColumn("progress_rate", col("progressed_count") / col("session_count"))
    )
