"""Typo detection for each set's weight, reps and date.

Each score is a posterior probability that compares the value's likelihood under a few common typos
with its likelihood under the athlete's baseline. Baselines use medians and quartiles, which are
robust to the typos themselves. Values more extreme than the common typos are treated as other
typos, so a score never decreases as its value becomes more extreme.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    rint,
    row_number,
    when,
)

from chalkbook.models.days import trailing_days_window, with_day_number
from chalkbook.models.records import is_new_record
from chalkbook.models.sessions import preceding_sessions_window
from chalkbook.operators.relational import lookup_join
from chalkbook.schemas import DAY_KEY, SESSION_KEY
from chalkbook.scratch import materialize

# Prior probability that a value is mistyped.
_TYPO_PRIOR = 0.002
# Athletes with fewer sets of an exercise than this fall back to the population baseline.
_MIN_OBSERVATIONS = 5
# Lower bound on the log-scale spread, so a low-variance history does not make every change an outlier.
_MIN_SPREAD = {"weight": 0.12, "reps": 0.2}
_DEFAULT_SPREAD = 1.0
# Soft upper bound on plausible values, applied even to exercises with little data.
_MAX_PLAUSIBLE_VALUE = {"weight": 1500, "reps": 200}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.35
# A date is plausible if the athlete has another workout within this many days of it.
_NEARBY_DAYS = 21
# Daily probability of a genuine isolated workout that far from all others.
_ISOLATED_DAY_RATE = 0.005
_DAYS_PER_YEAR = 365


def mistyped_set_scores(sets: DataFrame) -> DataFrame:
    """Return each set with typo scores from 0 to 1 for its weight, reps and date, plus a combined score.

    ``suspect`` names the highest-scoring field if its score exceeds 0.5. ``false_record`` flags a
    suspect weight above the athlete's baseline, which would inflate their personal record if kept.
    """
    logged_sets = sets.select(*SESSION_KEY, "set_number", "weight_lbs", "reps")
    with_date_scores = lookup_join(
        logged_sets, materialize(_score_isolated_days(sets)), DAY_KEY, "left"
    ).fillna({"date_score": 0.0})
    with_baselines = _with_log_values(
        lookup_join(
            with_date_scores,
            materialize(_compute_baselines(sets)),
            ["athlete_id", "exercise"],
        )
    )
    score_cols = {
        "weight_lbs": "weight_score",
        "reps": "reps_score",
        "date": "date_score",
    }
    max_score = greatest(*score_cols.values())
    suspect_field = coalesce(
        *(
            when(col(score_col) == max_score, field)
            for field, score_col in score_cols.items()
        )
    )
    is_above_baseline = col("weight_level") > least(
        "weight_centre", lit(math.log(_MAX_PLAUSIBLE_VALUE["weight"]))
    )
    return with_baselines.withColumns(
        {"weight_score": _weight_score(), "reps_score": _reps_score()}
    ).select(
        *logged_sets.columns,
        rint(exp("weight_centre")).alias("usual_weight_lbs"),
        rint(exp("reps_centre")).alias("usual_reps"),
        *score_cols.values(),
        (1 - math.prod(1 - col(score_col) for score_col in score_cols.values())).alias(
            "score"
        ),
        when(max_score > 0.5, suspect_field).alias("suspect"),
        (is_above_baseline & (col("weight_score") > 0.5)).alias("false_record"),
    )


def false_records(scored_sets: DataFrame) -> DataFrame:
    """Return the sessions whose personal record status changes when suspect weights are excluded.

    The ``verdict`` is ``false`` for a record caused by a typo, and ``hidden`` for a true record
    masked by an earlier typo. A single 10x weight masks all subsequent records.
    """
    trusted_weight = when(~col("false_record"), col("weight_lbs"))
    is_logged_record = col("logged_lbs").isNotNull() & is_new_record(
        "logged_lbs", "logged_best_lbs"
    )
    is_true_record = col("trusted_lbs").isNotNull() & is_new_record(
        "trusted_lbs", "trusted_best_lbs"
    )
    previous_bests = {
        f"{prefix}_best_lbs": F.max(f"{prefix}_lbs").over(preceding_sessions_window())
        for prefix in ("logged", "trusted")
    }
    return (
        scored_sets.groupBy(*SESSION_KEY)
        .agg(
            F.max("weight_lbs").alias("logged_lbs"),
            F.max(trusted_weight).alias("trusted_lbs"),
        )
        .withColumns(previous_bests)
        .filter(is_logged_record != is_true_record)
        .withColumn("verdict", when(is_logged_record, "false").otherwise("hidden"))
    )


def nullify_typos(scored_sets: DataFrame) -> DataFrame:
    """Replace weights and rep counts whose typo score exceeds 0.5 with null, and recompute set volume."""
    cleaned_cols = {
        "weight_lbs": when(col("weight_score") <= 0.5, col("weight_lbs")),
        "reps": when(col("reps_score") <= 0.5, col("reps")),
    }
    cleaned_sets = scored_sets.withColumns(cleaned_cols).select(
        *SESSION_KEY, "set_number", *cleaned_cols
    )
    return cleaned_sets.withColumn("set_volume_lbs", col("weight_lbs") * col("reps"))


def _with_log_values(sets: DataFrame) -> DataFrame:
    """Add log weight and log reps (null unless positive), so that a digit error becomes a constant offset."""
    return sets.withColumns(
        {"weight_level": log("weight_lbs"), "reps_level": log("reps")}
    )


def _compute_baselines(sets: DataFrame) -> DataFrame:
    """Compute the centre and spread of log weight and log reps per athlete and exercise."""
    athlete_profiles = materialize(_compute_athlete_profiles(sets))
    # Weight athletes equally in the population baseline, regardless of how many sets they log.
    aggs = (
        agg.alias(name) for name, agg in _log_value_aggs("own_{}_centre", copies=lit(1))
    )
    population_profiles = materialize(
        athlete_profiles.groupBy("exercise")
        .agg(*aggs)
        .select("exercise", *_profile_columns("all"))
    )

    def coalesce_stat(metric: str, stat: str, fallback: Column) -> Column:
        candidates = (
            when(
                col(f"{scope}_{metric}_count") >= _MIN_OBSERVATIONS,
                col(f"{scope}_{metric}_{stat}"),
            )
            for scope in ("own", "all")
        )
        return coalesce(*candidates, fallback).alias(f"{metric}_{stat}")

    return lookup_join(athlete_profiles, population_profiles, ["exercise"]).select(
        "athlete_id",
        "exercise",
        *(
            coalesce_stat(metric, "centre", col(f"own_{metric}_centre"))
            for metric in _MIN_SPREAD
        ),
        *(
            coalesce_stat(metric, "spread", lit(_DEFAULT_SPREAD))
            for metric in _MIN_SPREAD
        ),
    )


def _compute_athlete_profiles(sets: DataFrame) -> DataFrame:
    """Compute the count, centre and spread of each metric's log values per athlete and exercise.

    There are many small groups, so the value counts are combined with a window function. A grouped
    aggregate would serialize and shuffle a partial percentile buffer for nearly every row.
    """
    group_key = ["athlete_id", "exercise"]
    rounded_cols = {
        f"{metric}_level": _to_hundredths(f"{metric}_level") for metric in _MIN_SPREAD
    }
    value_counts = (
        _with_log_values(sets)
        .withColumns(rounded_cols)
        .groupBy(*group_key, *rounded_cols)
        .count()
    )
    ordered_window = Window.partitionBy(*group_key).orderBy("athlete_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = {
        name: agg.over(unbounded_window)
        for name, agg in _log_value_aggs("{}_level", col("count"))
    }
    return (
        value_counts.withColumns({**aggs, "place": row_number().over(ordered_window)})
        .filter("place = 1")
        .select(*group_key, *_profile_columns("own"))
    )


def _to_hundredths(col_name: str) -> Column:
    """Round to two decimal places, limiting the exact percentile to a few thousand distinct values."""
    return rint(col(col_name) * 100) / 100


def _log_value_aggs(
    column_pattern: str, copies: Column
) -> Iterator[tuple[str, Column]]:
    """Yield named count and quartile aggregates of each metric's log values, with ``copies`` as the row frequency."""
    for metric in _MIN_SPREAD:
        log_value = _to_hundredths(column_pattern.format(metric))
        yield f"{metric}_count", F.sum(when(log_value.isNotNull(), copies))
        yield f"{metric}_quartiles", percentile(log_value, [0.25, 0.5, 0.75], copies)


def _profile_columns(scope: str) -> Iterator[Column]:
    """Yield each metric's count, centre and spread columns, derived from ``_log_value_aggs``."""
    for metric, min_spread in _MIN_SPREAD.items():
        quartiles = col(f"{metric}_quartiles")
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        yield col(f"{metric}_count").alias(f"{scope}_{metric}_count")
        yield quartiles[1].alias(f"{scope}_{metric}_centre")
        yield greatest(spread, lit(min_spread)).alias(f"{scope}_{metric}_spread")


def _student_t_density(metric: str, residual: Column) -> Column:
    """Return the Student's t density (4 degrees of freedom) of ``residual``, scaled by the metric's spread."""
    spread = col(f"{metric}_spread")
    return 0.375 * F.pow(1 + F.pow(residual / spread, 2) / 4, -2.5) / spread


def _residual(metric: str) -> Column:
    return col(f"{metric}_level") - col(f"{metric}_centre")


def _valid_likelihood(metric: str) -> Column:
    excess = col(f"{metric}_level") - math.log(_MAX_PLAUSIBLE_VALUE[metric])
    return _student_t_density(metric, _residual(metric)) / (1 + exp(10 * excess))


def _typo_likelihood(metric: str, residual: Column, factor: float) -> Column:
    """Return the likelihood of ``residual`` given a typo that multiplies the value by ``factor`` or more."""
    return _student_t_density(metric, least(residual - math.log(factor), lit(0.0)))


def _typo_posterior(typo_likelihood: Column, valid_likelihood: Column) -> Column:
    typo_joint = typo_likelihood * _TYPO_PRIOR
    return coalesce(
        typo_joint / (typo_joint + valid_likelihood * (1 - _TYPO_PRIOR)), lit(0.0)
    )


def _weight_score() -> Column:
    """Score weight typos, modeled as a decimal point shifted one place. Bodyweight and assisted sets score 0."""
    return _typo_posterior(
        _typo_likelihood("weight", F.abs(_residual("weight")), 10) / 2,
        _valid_likelihood("weight"),
    )


def _reps_score() -> Column:
    """Score rep typos, modeled as a repeated digit. Negative reps score 1; zero reps is a valid failed attempt."""
    return when(col("reps") < 0, 1.0).otherwise(
        _typo_posterior(
            _typo_likelihood("reps", _residual("reps"), 11), _valid_likelihood("reps")
        )
    )


def _score_isolated_days(sets: DataFrame) -> DataFrame:
    """Compute ``date_score`` for days far from the athlete's other workouts. All other dates are assumed valid.

    Typos are modeled as a wrong year, with likelihood given by the athlete's activity rate a year earlier
    or later. The alternative is a genuine workout after a break, which is less likely the longer the break.
    """

    def activity_rate(years_ago: int) -> Column:
        window_days = 2 * _NEARBY_DAYS + 1
        return (
            count("*").over(
                trailing_days_window(
                    window_days, skip=years_ago * _DAYS_PER_YEAR - _NEARBY_DAYS
                )
            )
            / window_days
        )

    day_window = Window.partitionBy("athlete_id").orderBy("day_no")
    distances = (
        F.abs(offset_func("day_no").over(day_window) - col("day_no"))
        for offset_func in (lag, lead)
    )
    valid_likelihood = _ISOLATED_DAY_RATE * F.pow(_NEARBY_DAYS / col("days_apart"), 3)
    return (
        with_day_number(sets.select(*DAY_KEY).distinct())
        .withColumns(
            {
                "days_apart": least(*distances),
                "active_a_year_away": (activity_rate(1) + activity_rate(-1)) / 2,
            }
        )
        .filter(col("days_apart") > _NEARBY_DAYS)
        .select(
            *DAY_KEY,
            _typo_posterior(col("active_a_year_away"), valid_likelihood).alias(
                "date_score"
            ),
        )
    )
