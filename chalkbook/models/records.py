"""Personal records: compare each session with the previous best in its series."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, rank

from chalkbook.models.sessions import preceding_sessions_window
from chalkbook.schemas import SERIES_KEY, SESSION_KEY

RECORD_METRICS = ("max_weight_lbs", "total_volume_lbs", "total_reps")


def is_new_record(value_col: str, best_col: str) -> Column:
    """Return true if the value strictly exceeds the best or there is no best yet. Never null."""
    return coalesce(col(value_col) > col(best_col), col(best_col).isNull())


def delta_from_best(value_col: str, best_col: str) -> Column:
    """Return the value minus the best, or 0 if there is no best yet."""
    return col(value_col) - coalesce(best_col, value_col)


def personal_records(sessions: DataFrame, carried: Iterable[str] = ()) -> DataFrame:
    """Return each session with the previous bests in its series, its weight rank and its record flag.

    Ties on weight are broken by earliest date, and null weights rank first.
    The ``carried`` columns are passed through unchanged.
    """
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        desc_nulls_first("max_weight_lbs"), "logged_date"
    )
    # Rank first so that the later windows leave the rows in date order, avoiding another sort on write.
    ranked = sessions.withColumn("weight_rank", rank().over(rank_window).cast("long"))
    return ranked.select(
        *SESSION_KEY,
        *RECORD_METRICS,
        *carried,
        F.max("max_weight_lbs")
        .over(preceding_sessions_window())
        .alias("prev_best_weight_lbs"),
        F.max("total_volume_lbs")
        .over(preceding_sessions_window())
        .alias("prev_best_volume_lbs"),
        "weight_rank",
    ).withColumns(
        {
            "is_weight_pr": is_new_record("max_weight_lbs", "prev_best_weight_lbs"),
            "weight_pr_increase_lbs": delta_from_best(
                "max_weight_lbs", "prev_best_weight_lbs"
            ),
        }
    )
