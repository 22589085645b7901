"""Models that predict an athlete's next session of an exercise from their previous sessions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    when,
)

from chalkbook.functions.numbers import clip
from chalkbook.learning.linear import (
    Features,
    fit_logistic_regression,
    fit_linear_regression,
)
from chalkbook.models.progress import session_progress
from chalkbook.models.sessions import series_window
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import SERIES_KEY, SESSION_KEY
from chalkbook.scratch import materialize

# Lookback window, in sessions, for an athlete's rolling statistics.
_RECENT_SESSIONS = 8


def next_session_weight(
    sets: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
    max_step_lbs: float = 20,
) -> DataFrame:
    """Predict the top weight for each day of a series after ``cutoff``, using earlier days.

    The model predicts the change from the working weight: an increase once reps reach the top of
    their range, a decrease after a layoff, and reversion towards the recent average.

    Changes larger than ``max_step_lbs`` are attributed to typos or shared accounts and excluded from
    training, but those days still get a prediction. Pass infinity to disable this filter.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("logged_date")
    history = materialize(
        sets.filter("weight_lbs IS NOT NULL")
        .groupBy(*SERIES_KEY, "logged_date")
        .agg(
            F.max("weight_lbs").alias("actual_lbs"),
            F.min("reps").alias("fewest"),
            F.max("reps").alias("most"),
        )
        .withColumn("weight", col("actual_lbs").cast("double"))
        .select(
            *SERIES_KEY,
            "logged_date",
            "actual_lbs",
            lag("actual_lbs").over(date_window).alias("previous_lbs"),
            lag("weight", 2).over(date_window).alias("second_last"),
            lag("weight", 3).over(date_window).alias("third_last"),
            avg("weight")
            .over(date_window.rowsBetween(-_RECENT_SESSIONS, -1))
            .alias("recent_mean"),
            lag("fewest").over(date_window).alias("last_fewest_reps"),
            lag("most").over(date_window).alias("last_most_reps"),
            F.max("most")
            .over(date_window.rowsBetween(-_RECENT_SESSIONS, -1))
            .alias("recent_most_reps"),
            datediff("logged_date", lag("logged_date").over(date_window)).alias(
                "rest_days"
            ),
        )
        .filter("previous_lbs IS NOT NULL")
        .withColumns(_working_weight())
    )
    step = col("actual_lbs").cast("double") - col("working")
    is_train = col("logged_date") <= cutoff
    train_df = history.filter(is_train & (F.abs(step) <= max_step_lbs))
    predicted = col("working") + fit_linear_regression(
        train_df, _step_features(rules, max_step_lbs), step
    )
    return history.filter(~is_train).select(
        *SERIES_KEY,
        "logged_date",
        "actual_lbs",
        "previous_lbs",
        predicted.alias("predicted_lbs"),
    )


def progress_chance(
    sessions: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability of progress for each session after ``cutoff`` that has a previous session.

    Progress is most likely when the previous session was below the athlete's rolling averages.
    """
    recent_window = series_window().rowsBetween(-_RECENT_SESSIONS, -1)
    history = materialize(
        session_progress(sessions)
        .select(
            *SESSION_KEY,
            "made_progress",
            "prev_weight",
            "prev_reps",
            "prev_sets",
            lag("max_weight_lbs", 2).over(series_window()).alias("older_weight"),
            lag("total_reps", 2).over(series_window()).alias("older_reps"),
            avg(col("max_weight_lbs").cast("double"))
            .over(recent_window)
            .alias("usual_weight"),
            avg("total_reps").over(recent_window).alias("usual_reps"),
            avg("sets_completed").over(recent_window).alias("usual_sets"),
            row_number().over(series_window()).alias("session_no"),
            datediff("logged_date", lag("logged_date").over(series_window())).alias(
                "rest_days"
            ),
        )
        .filter("session_no > 1")
    )
    is_train = col("logged_date") <= cutoff
    probability = fit_logistic_regression(
        history.filter(is_train), _progress_features(rules), col("made_progress")
    )
    return history.filter(~is_train).select(
        *SESSION_KEY, "made_progress", probability.alias("probability")
    )


def _working_weight() -> dict[str, Column]:
    """Return the recent median and working weight: the last weight, unless a spike or a light day after two steady ones."""
    lag1 = col("previous_lbs").cast("double")
    lag2 = coalesce("second_last", lag1)
    lag3 = coalesce("third_last", lag2)
    median = greatest(least(lag1, lag2), least(greatest(lag1, lag2), lag3))
    is_spike = (median > 0) & (lag1 > 2 * median)
    is_light_day = lag1.between(0.65 * lag2, 0.9 * lag2) & (
        F.abs(lag2 - lag3) < 0.12 * lag2
    )
    return {
        "recent_median": median,
        "working": when(is_spike, median).when(is_light_day, lag2).otherwise(lag1),
    }


def _step_features(rules: Rules, max_step_lbs: float) -> Features:
    def clipped_delta(
        target_col: str, lower: float = -max_step_lbs, upper: float = max_step_lbs
    ) -> Column:
        return clip(col(target_col).cast("double") - col("working"), lower, upper)

    indicators = {
        "any": lit(True),
        "all_sets_at_top": col("last_fewest_reps") >= rules.rep_high,
        "one_set_at_top": col("last_most_reps") >= rules.rep_high,
        "at_own_top": col("last_fewest_reps") >= col("recent_most_reps"),
        "trains_higher_reps": col("recent_most_reps") > rules.rep_high + 1,
        "missed_reps": col("last_fewest_reps") < rules.rep_low,
        "two_weeks_off": col("rest_days") > 14,
        "three_weeks_off": col("rest_days") > 21,
    }
    has_load = col("working") > 0
    # An effect may be fixed or proportional to the weight, so each indicator also gets an interaction term.
    return {
        **{name: indicator & has_load for name, indicator in indicators.items()},
        **{
            f"{name}_by_load": when(indicator, clip(col("working"), 0, 300))
            for name, indicator in indicators.items()
        },
        "to_last": clipped_delta("previous_lbs"),
        "to_mean": clipped_delta("recent_mean"),
        "up_to_second_last": clipped_delta("second_last", lower=0),
        "down_to_second_last": clipped_delta("second_last", upper=0),
        "up_to_median": clipped_delta("recent_median", lower=0),
        "down_to_median": clipped_delta("recent_median", upper=0),
    }


def _progress_features(rules: Rules) -> Features:
    weight = col("prev_weight")
    reps = col("prev_reps")
    sets = col("prev_sets")
    return {
        "no_weight": weight.isNull(),
        "no_reps": reps.isNull(),
        "bodyweight": weight == 0,
        "sets_short": clip(sets - col("usual_sets"), -1, 0),
        "sets_extra": clip(sets - col("usual_sets"), 0, 1),
        "reps_over_usual": clip(reps - col("usual_reps"), -4, 4),
        "reps_change": clip(reps - col("older_reps"), -3, 3),
        "reps_per_set": clip(reps / sets, 0, 2 * rules.rep_high),
        "due_for_more_weight": (reps + 1 >= sets * rules.rep_high) & (weight > 0),
        "weight_fell": weight < col("older_weight"),
        "weight_rose": weight > col("older_weight"),
        "weight_under_usual": weight < col("usual_weight") - 0.005,
        "no_rest": col("rest_days") < 2,
        "two_weeks_off": col("rest_days") > 14,
        "three_weeks_off": col("rest_days") > 21,
        "experience": log("session_no"),
    }
