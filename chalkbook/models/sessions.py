"""Aggregate sets into sessions, keyed by athlete, date, day type, exercise and side.

Sessions are built in two steps. First come the totals (sums and min/max values), which can be merged
across tasks, loads and micro-batches. The mean and compliance flags are then derived from the totals.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from chalkbook.functions.numbers import exact_mean
from chalkbook.models import staging
from chalkbook.operators.crowding import find_skewed_groups
from chalkbook.operators.relational import lookup_join
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import SERIES_KEY, SESSION_KEY

# A task that aggregates and ranks holds two aggregates as well as two sorts, more than doubling memory per
# session, so it gets only part of a shuffle partition. An integer factor keeps it within one storage bucket.
_TASKS_PER_PARTITION = 4


def workout_sessions(sets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per session with its totals, max and mean weight, and compliance flags.

    Null weights and reps are ignored; a metric is null if all of its inputs are null.
    """
    return evaluate_sessions(session_totals(sets), rules).select(
        *SESSION_KEY,
        "is_unilateral",
        "expected_sets",
        "sets_completed",
        "total_reps",
        "max_weight_lbs",
        "avg_weight_lbs",
        "total_volume_lbs",
        "all_sets_in_rep_range",
        "completed_all_sets",
    )


def planned_sessions(
    sets: DataFrame, plan: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate sessions against a coach's plan, falling back to ``rules`` for targets the plan omits."""
    expected_sets = coalesce("planned_sets", lit(rules.default_sets))
    rep_low = coalesce("rep_low", lit(rules.rep_low))
    rep_high = coalesce("rep_high", lit(rules.rep_high))
    return (
        lookup_join(
            session_totals(sets),
            plan.withColumn("listed", lit(True)),
            ["exercise"],
            "left",
        )
        .withColumns(_compliance_columns(expected_sets, rep_low, rep_high))
        .select(
            *SESSION_KEY,
            col("listed").isNotNull().alias("in_plan"),
            coalesce("per_side", lit(False)).alias("is_unilateral"),
            "expected_sets",
            "sets_completed",
            "completed_all_sets",
            "all_sets_in_rep_range",
        )
    )


def session_totals(sets: DataFrame) -> DataFrame:
    """Compute the mergeable aggregates for each session."""
    return sets.groupBy(*SESSION_KEY).agg(
        count("*").alias("sets_completed"),
        count("weight_lbs").alias("weighed_sets"),
        F.sum("reps").alias("total_reps"),
        F.sum("weight_lbs").alias("weight_sum_lbs"),
        F.sum("set_volume_lbs").alias("total_volume_lbs"),
        F.max("weight_lbs").alias("max_weight_lbs"),
        F.min("reps").alias("min_reps"),
        F.max("reps").alias("max_reps"),
    )


def partitioned_session_totals(
    sets: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``session_totals`` partitioned by ``shuffle``, which must co-locate each session's rows.

    The aggregation reuses that shuffle. Skewed accounts are aggregated before it instead, because a
    single series can hold an unbounded number of sets.
    """
    skew = find_skewed_groups(sets, ["athlete_id"])
    if skew is None:
        return session_totals(shuffle(sets))
    return session_totals(shuffle(sets.filter(~skew.test))).unionByName(
        shuffle(session_totals(sets.filter(skew.test)))
    )


def deal_for_windows(rows: DataFrame) -> DataFrame:
    """Repartition sets or totals by series, so one shuffle serves both the aggregation and ``series_window``."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(_TASKS_PER_PARTITION * shuffle_partitions, *SERIES_KEY)


def combine_totals(totals: DataFrame, carried: Iterable[str] = ()) -> DataFrame:
    """Merge partial totals into one row per session, summing all but the min/max columns.

    Each ``carried`` column must be non-null in at most one row per session; that value is preserved.
    """
    agg_overrides = {
        "max_weight_lbs": F.max,
        "max_reps": F.max,
        "min_reps": F.min,
        **dict.fromkeys(carried, F.max),
    }
    metrics = [name for name in totals.columns if name not in SESSION_KEY]
    return totals.groupBy(*SESSION_KEY).agg(
        *(agg_overrides.get(name, F.sum)(name).alias(name) for name in metrics)
    )


def evaluate_sessions(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the mean weight, unilateral flag, expected sets and compliance flags to session totals."""
    return totals.withColumns(
        {
            "avg_weight_lbs": exact_mean(
                col("weight_sum_lbs"), col("weighed_sets"), "decimal(7,2)"
            ),
            "is_unilateral": staging.is_unilateral(rules),
            **_compliance_columns(
                staging.expected_sets(rules), lit(rules.rep_low), lit(rules.rep_high)
            ),
        }
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series (athlete, exercise, side) and ordered by date, then day type.

    A series has at most one session per date and day type, so its size is bounded by the number of
    dates even for a high-volume shared account, and a plain window is safe from skew.
    """
    return Window.partitionBy(*SERIES_KEY).orderBy(
        "logged_date", asc_nulls_last("day_type")
    )


def preceding_sessions_window() -> WindowSpec:
    """Return a window over all sessions in the series before the current one."""
    return series_window().rowsBetween(Window.unboundedPreceding, -1)


def _compliance_columns(
    expected_sets: Column, rep_low: Column, rep_high: Column
) -> dict[str, Column]:
    return {
        "expected_sets": expected_sets,
        "completed_all_sets": col("sets_completed") == expected_sets,
        "all_sets_in_rep_range": (col("min_reps") >= rep_low)
        & (col("max_reps") <= rep_high),
    }
