"""Current personal records and their history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from chalkbook.functions.numbers import cents, pair_sort_key
from chalkbook.models.records import is_new_record
from chalkbook.models.sessions import preceding_sessions_window, series_window
from chalkbook.schemas import SERIES_KEY, SESSION_KEY


def current_records(sets: DataFrame) -> DataFrame:
    """Return each series' best set weight and session volume, with the dates they were first reached.

    ``best_weight_reps`` is the highest rep count logged at the best weight.
    """
    weight_reps_key = pair_sort_key(cents("weight_lbs"), col("reps"))
    sessions = sets.groupBy(*SESSION_KEY).agg(
        F.max("weight_lbs").alias("weight_lbs"),
        max_by("reps", weight_reps_key).alias("reps"),
        F.sum("set_volume_lbs").alias("volume_lbs"),
    )
    return sessions.groupBy(*SERIES_KEY).agg(
        count("*").alias("session_count"),
        F.max("logged_date").alias("last_date"),
        F.max("weight_lbs").alias("best_weight_lbs"),
        _first_date_of_best("weight_lbs").alias("best_weight_date"),
        max_by("reps", weight_reps_key).alias("best_weight_reps"),
        F.max("volume_lbs").alias("best_volume_lbs"),
        _first_date_of_best("volume_lbs").alias("best_volume_date"),
    )


def volume_records(sessions: DataFrame) -> DataFrame:
    """Return the sessions that set a volume record in their series, and how long each record stood."""
    return (
        sessions.filter("total_volume_lbs IS NOT NULL")
        .select(*SESSION_KEY, "total_volume_lbs")
        .withColumn(
            "prev_best_volume_lbs",
            F.max("total_volume_lbs").over(preceding_sessions_window()),
        )
        .filter(is_new_record("total_volume_lbs", "prev_best_volume_lbs"))
        .withColumn("beaten_on", lead("logged_date").over(series_window()))
        .withColumn("days_stood", datediff("beaten_on", "logged_date"))
    )


def rep_max_frontier(sets: DataFrame) -> DataFrame:
    """Return the Pareto frontier of (weight, reps) pairs for each series.

    Sets are pre-aggregated so that each window partition holds only distinct pairs.
    In descending weight order, a pair is non-dominated if it has more reps than all preceding pairs.
    """
    preceding_pairs_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(desc("weight_lbs"), desc("reps"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sets.filter("weight_lbs IS NOT NULL AND reps >= 1")
        .groupBy(*SERIES_KEY, "weight_lbs", "reps")
        .agg(F.min("logged_date").alias("first_date"), count("*").alias("set_count"))
        .withColumn("reps_to_beat", F.max("reps").over(preceding_pairs_window))
        .filter(is_new_record("reps", "reps_to_beat"))
        .drop("reps_to_beat")
    )


def _first_date_of_best(metric_col: str) -> Column:
    sort_key = when(
        col(metric_col).isNotNull(), struct(-col(metric_col), "logged_date")
    )
    return min_by("logged_date", sort_key)
