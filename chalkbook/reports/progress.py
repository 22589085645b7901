"""Reports on the number of days since each exercise last progressed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    lit,
)

from chalkbook.functions import display
from chalkbook.models.progress import last_progress
from chalkbook.operators.ordered import number_rows
from chalkbook.operators.relational import lookup_join
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.scratch import materialize


def progress_report(
    sessions: DataFrame, as_of: date | None = None, dates: DataFrame | None = None
) -> DataFrame:
    """Return the days since weight, reps or sets last increased, per series and day type, stalest first.

    ``as_of`` overrides the current date. It does not filter rows, so later progress gives negative days.
    ``dates`` optionally provides the precomputed ``progress_dates`` of the sessions.
    """
    order = [asc_nulls_last("day_type"), *_staleness_order()]
    return number_rows(
        _progress_rows(sessions, as_of, dates), ["athlete_id"], order
    ).select(
        "athlete_id",
        "row_no",
        "exercise",
        "side",
        "exercise_label",
        "day_type",
        "last_progress_date",
        "total_sessions",
        "days_since_progress",
    )


def progress_board(
    sessions: DataFrame, as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return progress cards for the configured day types, with urgency, caption and bar length.

    Bars are scaled to the athlete's maximum days since progress, including day types that are not configured.
    """
    progress = _progress_rows(sessions, as_of)
    days = col("days_since_progress")
    max_days = progress.groupBy("athlete_id").agg(
        greatest(F.max(days), lit(1)).alias("longest_days")
    )
    board_rows = progress.filter(col("day_type").isin(rules.day_types))
    cards = number_rows(board_rows, ["athlete_id", "day_type"], _staleness_order())
    return lookup_join(cards, max_days, ["athlete_id"]).select(
        "athlete_id",
        "day_type",
        array_position(lit(rules.day_types), col("day_type"))
        .cast("int")
        .alias("group_no"),
        col("row_no").alias("item_no"),
        display.display_name("exercise_label").alias("display_name"),
        "last_progress_date",
        "total_sessions",
        days,
        display.urgency_band(days, rules).alias("urgency"),
        display.recency_caption(days).alias("caption"),
        F.round(coalesce(days, lit(0)) / col("longest_days") * 100)
        .cast("int")
        .alias("bar_pct"),
    )


def _progress_rows(
    sessions: DataFrame, as_of: date | None, dates: DataFrame | None = None
) -> DataFrame:
    columns = {
        "exercise_label": display.exercise_label(),
        "days_since_progress": display.days_since("last_progress_date", as_of),
        "last_progress_date": display.format_date("last_progress_date"),
    }
    return (
        materialize(last_progress(sessions).withColumns(columns))
        if dates is None
        else dates.withColumns(columns)
    )


def _staleness_order() -> list[Column | str]:
    return [desc_nulls_last("days_since_progress"), "exercise_label", "exercise"]
