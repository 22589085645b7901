"""Session-over-session progress.

Records compare a session with the best so far, while progress compares it only with the previous one.
More reps at a lower weight therefore count as progress, as does any session after one with a null weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from chalkbook.models.records import is_new_record
from chalkbook.models.sessions import series_window
from chalkbook.schemas import SERIES_KEY, SESSION_KEY

_PREVIOUS_COLUMNS = {
    "max_weight_lbs": "prev_weight",
    "total_reps": "prev_reps",
    "sets_completed": "prev_sets",
}


def session_progress(sessions: DataFrame) -> DataFrame:
    """Compare each session with the previous one under both definitions of progress."""
    return with_progress(sessions.select(*SESSION_KEY, *_PREVIOUS_COLUMNS))


def with_progress(sessions: DataFrame) -> DataFrame:
    """Add the previous session's metrics and two non-null progress flags.

    ``gained_weight_or_reps`` is the strict definition; ``made_progress`` also counts an added set.
    """
    gained = is_new_record("max_weight_lbs", "prev_weight") | _metric_increased(
        "total_reps"
    )
    return sessions.withColumns(
        {
            prev_col: lag(metric).over(series_window())
            for metric, prev_col in _PREVIOUS_COLUMNS.items()
        }
    ).withColumns(
        {
            "gained_weight_or_reps": gained,
            "made_progress": gained | _metric_increased("sets_completed"),
        }
    )


def last_progress(sessions: DataFrame) -> DataFrame:
    """Return the session count and latest progress date per series and day type.

    Sessions are compared across day types, so the date can be null for a given day type.
    """
    return progress_dates(sessions).drop("last_gain_date", "total_sets")


def progress_dates(sessions: DataFrame) -> DataFrame:
    """Return the ``last_progress`` columns plus ``total_sets`` and ``last_gain_date`` (latest weight or rep gain)."""
    return (
        session_progress(sessions)
        .groupBy(*SERIES_KEY, "day_type")
        .agg(
            count("*").alias("total_sessions"),
            F.max(when(col("made_progress"), col("logged_date"))).alias(
                "last_progress_date"
            ),
            F.max(when(col("gained_weight_or_reps"), col("logged_date"))).alias(
                "last_gain_date"
            ),
            F.sum("sets_completed").alias("total_sets"),
        )
    )


def _metric_increased(metric: str) -> Column:
    return coalesce(col(metric) > col(_PREVIOUS_COLUMNS[metric]), lit(False))
