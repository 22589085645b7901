"""Row-level reports for readings, sessions and sets.

Row numbering scans its input more than once, so pass stored, staged or materialized DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, desc, explode, expr, when

from chalkbook.functions.display import format_date, exercise_label
from chalkbook.models.sessions import session_totals
from chalkbook.models.staging import SET_VOLUME
from chalkbook.operators.ordered import number_rows
from chalkbook.schemas import SESSION_KEY
from chalkbook.scratch import materialize_as_parquet

ANY_DAY_TYPE = "all"

# Maps each charted session column to its metric name in the reports.
METRICS = {
    "max_weight_lbs": "max_weight",
    "total_volume_lbs": "total_volume",
    "total_reps": "total_reps",
    "sets_completed": "sets_completed",
}

_SET_COLUMNS = ("day_type", "exercise", "side", "set_number", "weight_lbs", "reps")


class SearchRequest(NamedTuple):
    """A set log search. The text is lowercased but not trimmed, and wildcards are not supported."""

    day_type: str = ANY_DAY_TYPE
    text: str = ""

    def matches(self) -> Column:
        """Return a predicate for sets that match the day type and whose exercise or side contains the text."""
        text = self.text.lower()
        has_text = col("exercise").contains(text) | col("side").contains(text)
        return (
            has_text
            if self.day_type == ANY_DAY_TYPE
            else (col("day_type") == self.day_type) & has_text
        )


def weight_report(trend: DataFrame) -> DataFrame:
    """Format ``daily_weight`` output as each athlete's readings in date order, with rolling average and change."""
    return trend.select(
        "athlete_id",
        "row_no",
        format_date("logged_date").alias("date"),
        "weight_lbs",
        col("weight_7day_avg_lbs").alias("rolling_7d_avg"),
        col("weight_change_lbs").alias("change"),
    )


def aggregate_report_sessions(sets: DataFrame) -> DataFrame:
    """Aggregate ``sets`` into sessions with only the report metrics, materialized for reuse across reports."""
    return materialize_as_parquet(session_totals(sets).select(*SESSION_KEY, *METRICS))


def session_report(sessions: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each athlete's sessions in date order, with exercise labels and the four charted metrics.

    ``counts`` optionally provides precomputed session counts per athlete; see ``find_skewed_groups``.
    """
    order = [
        asc_nulls_last(name) for name in ("logged_date", "exercise", "side", "day_type")
    ]
    return number_rows(
        sessions.select(*SESSION_KEY, *METRICS), ["athlete_id"], order, counts
    ).select(
        "athlete_id",
        "row_no",
        format_date("logged_date").alias("date"),
        "day_type",
        "exercise",
        "side",
        exercise_label().alias("exercise_label"),
        *(col(source_col).alias(metric) for source_col, metric in METRICS.items()),
    )


def set_log(sets: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each athlete's sets in descending date order.

    ``counts`` optionally provides precomputed set counts per athlete; see ``find_skewed_groups``.
    """
    tiebreakers = ("exercise", "side", "set_number", "day_type", "weight_lbs", "reps")
    order = [desc("logged_date"), *map(asc_nulls_last, tiebreakers)]
    numbered = number_rows(
        sets.select("athlete_id", "logged_date", *_SET_COLUMNS),
        ["athlete_id"],
        order,
        counts,
    )
    # Recomputing the volume is cheaper than shuffling it.
    return numbered.withColumn("set_volume_lbs", expr(SET_VOLUME)).select(
        "athlete_id", "row_no", *_set_log_columns()
    )


def search_sets(sets: DataFrame, searches: Sequence[SearchRequest]) -> DataFrame:
    """Return the sets matching each search in a single scan. ``request_no`` is the search's 1-based index."""
    match_exprs = (
        when(search.matches(), request_no)
        for request_no, search in enumerate(searches, start=1)
    )
    return (
        sets.withColumn("request_no", explode(array(*match_exprs)))
        .filter(col("request_no").isNotNull())
        .select("request_no", "athlete_id", *_set_log_columns())
    )


def _set_log_columns() -> list[Column | str]:
    return [
        format_date("logged_date").alias("date"),
        *_SET_COLUMNS,
        col("set_volume_lbs").alias("volume"),
    ]
