"""Coaching recommendations derived from the training logs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from chalkbook.models.progress import with_progress
from chalkbook.models.sessions import series_window
from chalkbook.models.staging import expected_sets
from chalkbook.operators.as_of import join_as_of
from chalkbook.operators.relational import lookup_join
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY, SERIES_KEY

# Ignore sessions whose max weight differs from the rolling median by more than this factor.
_OUTLIER_FACTOR = 3


def next_load_advice(
    session_totals: DataFrame,
    plan: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    plate_lbs: Decimal = Decimal(5),
) -> DataFrame:
    """Recommend each series' next target by double progression from its latest non-outlier session.

    The first matching rule applies: ``drop_weight`` if all sets are below the rep range, ``add_reps``
    if the lowest-rep set is below the top of the range, ``add_set`` if there are fewer sets than planned,
    otherwise ``add_weight`` and reset reps to the bottom of the range. The weight changes by ``plate_lbs``
    or the series' smallest past increase, whichever is less. ``plan`` provides each exercise's set count
    and rep range, with missing values defaulting to ``rules``.
    """
    weight = col("max_weight_lbs")
    min_reps = col("min_reps")
    sets_completed = col("sets_completed")
    weight_change = weight - lag(weight).over(series_window())
    min_increase = F.min(when(col("rise") > 0, col("rise"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    latest_sessions = (
        _filter_outlier_sessions(session_totals)
        .withColumns(
            {
                "rise": weight_change,
                "next_date": lead("logged_date").over(series_window()),
            }
        )
        .withColumn("step", least(min_increase, lit(plate_lbs)))
        .filter("next_date IS NULL")
    )
    targets = {
        "planned_sets": expected_sets(rules),
        "rep_low": lit(rules.rep_low),
        "rep_high": lit(rules.rep_high),
    }
    if plan is not None:
        latest_sessions = lookup_join(
            latest_sessions, plan.select("exercise", *targets), ["exercise"], "left"
        )
        targets = {name: coalesce(name, default) for name, default in targets.items()}
    planned_sets, rep_low, rep_high = targets.values()

    def build_advice(
        advice: str, weight_lbs: Column, reps: Column, set_count: Column
    ) -> Column:
        return struct(
            lit(advice).alias("advice"),
            weight_lbs.cast("decimal(7,2)").alias("target_weight_lbs"),
            reps.alias("target_reps"),
            set_count.alias("target_sets"),
        )

    # Clamp weighted lifts at zero; bodyweight and assisted lifts may go negative (more assistance).
    reduced_weight = greatest(weight - col("step"), when(weight > 0, 0))
    capped_sets = least(sets_completed, planned_sets)
    recommendation = (
        when(
            col("max_reps") < rep_low,
            build_advice("drop_weight", reduced_weight, rep_low, capped_sets),
        )
        .when(
            min_reps < rep_high,
            build_advice(
                "add_reps", weight, greatest(min_reps + 1, rep_low), capped_sets
            ),
        )
        .when(
            sets_completed < planned_sets,
            build_advice("add_set", weight, rep_high, sets_completed + 1),
        )
        .otherwise(
            build_advice("add_weight", weight + col("step"), rep_low, capped_sets)
        )
    )
    return latest_sessions.withColumn("chosen", recommendation).select(
        *SERIES_KEY,
        col("logged_date").alias("last_date"),
        weight.alias("last_weight_lbs"),
        min_reps.alias("last_fewest_reps"),
        "chosen.*",
    )


def _filter_outlier_sessions(session_totals: DataFrame) -> DataFrame:
    """Drop sessions with null weight or reps, and weight outliers from the five-session rolling median."""
    weight = col("max_weight_lbs")
    recent_weights = sort_array(
        collect_list(weight).over(series_window().rowsBetween(-4, 0))
    )
    median = get("last_five", expr("int((size(last_five) - 1) div 2)"))
    is_outlier = (
        (weight > 0)
        & (median > 0)
        & ~weight.between(median / _OUTLIER_FACTOR, median * _OUTLIER_FACTOR)
    )
    return (
        session_totals.dropna(subset=["max_weight_lbs", "min_reps"])
        .withColumn("last_five", recent_weights)
        .filter(~is_outlier)
    )


def progress_by_weight_phase(
    sessions: DataFrame, phases: DataFrame, steady_lbs_per_week: float = 0.25
) -> DataFrame:
    """Compute each athlete's progress rate per body-weight phase.

    A phase is ``gaining`` or ``losing`` if its absolute slope exceeds ``steady_lbs_per_week``, else
    ``steady``. Sessions without a previous weight are excluded, as are phases with no sessions left.
    """
    daily_progress = (
        with_progress(sessions)
        .filter("prev_weight IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("sessions"), count_if("made_progress").alias("progressed")
        )
    )
    slope = col("lbs_per_week")
    direction = when(slope > steady_lbs_per_week, "gaining").when(
        slope < -steady_lbs_per_week, "losing"
    )
    return (
        join_as_of(
            daily_progress,
            phases.withColumn("logged_date", col("first_date")),
            ["athlete_id"],
            "logged_date",
        )
        .filter("logged_date <= last_date")
        .groupBy(
            "athlete_id",
            "phase_no",
            "first_date",
            "last_date",
            direction.otherwise("steady").alias("direction"),
        )
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("progressed").alias("progressed_count"),
        )
        .withColumn("progress_rate", col("progressed_count") / col("session_count"))
    )
