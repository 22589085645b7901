"""Entry points that run the ML models on a data directory. Data after ``cutoff`` is excluded from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkbook.learning import (
    athletes,
    body_weight,
    day_types,
    lifts,
    recommendations,
    typos,
)
from chalkbook.models.queries import session_totals, stage_sets, stage_weights
from chalkbook.periods import DROPOUT_CUTOFF, TRAINING_CUTOFF
from chalkbook.sources.inputs import read_exercise_plan


def next_session_weight(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual top weight per exercise for each day after ``cutoff``."""
    return lifts.next_session_weight(stage_sets(spark, data_dir), cutoff)


def progress_chance(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted probability of progress and the actual outcome for each session after ``cutoff``."""
    return lifts.progress_chance(session_totals(spark, data_dir), cutoff)


def body_weight_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast body weight two weeks ahead of each weigh-in after ``cutoff``."""
    return body_weight.body_weight_forecast(stage_weights(spark, data_dir), cutoff)


def dropout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DROPOUT_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active athlete is inactive for the next four weeks."""
    return athletes.dropout_risk(stage_sets(spark, data_dir), cutoff)


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five segments by workout habits."""
    return athletes.athlete_segments(stage_sets(spark, data_dir))


def day_type_fill(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a day type for sessions without a recognized one and for all sessions after ``cutoff``."""
    return day_types.day_type_fill(stage_sets(spark, data_dir), cutoff)


def exercise_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five untried exercises from the plan to each athlete, using collaborative filtering."""
    plan = read_exercise_plan(spark, data_dir)
    return recommendations.exercise_recommendations(
        stage_sets(spark, data_dir), plan, cutoff
    )


def mistyped_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each set's weight, reps or date is a typo."""
    return typos.mistyped_set_scores(stage_sets(spark, data_dir))


def false_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false personal records caused by mistyped weights, and the true records they mask."""
    return typos.false_records(mistyped_set_scores(spark, data_dir))
