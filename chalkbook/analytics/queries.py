"""Analytics query entry points that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkbook.analytics import (
    body_weight,
    coaching,
    community,
    habits,
    progress,
    records,
    standings,
    workload,
)
from chalkbook.learning.typos import mistyped_set_scores, nullify_typos
from chalkbook.models import sessions
from chalkbook.models.queries import session_totals, stage_sets, stage_weights
from chalkbook.periods import PERIOD_START, REPORT_DATE
from chalkbook.sources.inputs import read_exercise_plan


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's current weight and volume records, with the dates they were set."""
    return records.current_records(stage_sets(spark, data_dir))


def volume_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that set a volume record, and how long each record stood."""
    return records.volume_records(session_totals(spark, data_dir))


def rep_max_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's Pareto frontier of weight and reps per exercise."""
    return records.rep_max_frontier(stage_sets(spark, data_dir))


def plateau_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive sessions without progress."""
    return progress.plateau_runs(session_totals(spark, data_dir))


def staleness_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = PERIOD_START,
    end_date: date = REPORT_DATE,
) -> DataFrame:
    """Return month-end snapshots of the progress board's urgency bands."""
    return progress.staleness_history(
        session_totals(spark, data_dir), start_date, end_date
    )


def rest_and_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the progress rate by exercise and number of rest days."""
    return progress.rest_and_progress(session_totals(spark, data_dir))


def exercise_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten athletes per exercise by heaviest lift."""
    return standings.exercise_leaderboard(stage_sets(spark, data_dir))


def strength_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's estimated one-rep maximum and its percentile rank per exercise."""
    return standings.strength_percentiles(stage_sets(spark, data_dir))


def approx_lift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strength standards as five quantiles of the weight lifted per exercise."""
    return standings.lift_quantiles(stage_sets(spark, data_dir))


def approx_common_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent (exercise, weight) pairs, for equipment planning."""
    return standings.common_loads(stage_sets(spark, data_dir))


def calendar_weight_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling seven-day body-weight average per calendar date, filling short gaps."""
    return body_weight.calendar_weight_avg(stage_weights(spark, data_dir))


def smoothed_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed body-weight trend over irregularly spaced readings."""
    return body_weight.smoothed_weight(stage_weights(spark, data_dir))


def weight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each athlete's body weight into phases of steady gain, loss or maintenance."""
    return body_weight.weight_phases(stage_weights(spark, data_dir))


def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each athlete's weekly training and mean body weight, with week-over-week changes."""
    return workload.weekly_digest(
        stage_sets(spark, data_dir), stage_weights(spark, data_dir)
    )


def workload_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acute:chronic workload ratio (7 vs. 28 days) to detect spikes in training load."""
    return workload.workload_ratio(stage_sets(spark, data_dir))


def bodyweight_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, counting bodyweight sets at the last known body weight."""
    return workload.bodyweight_volume(
        stage_sets(spark, data_dir), stage_weights(spark, data_dir)
    )


def training_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each athlete's training days into blocks separated by gaps of over two weeks."""
    return workload.training_blocks(stage_sets(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all athletes' totals by month, day type and exercise, with subtotals and a grand total."""
    return workload.volume_rollup(stage_sets(spark, data_dir))


def monthly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's monthly compliance with the rep range and expected set count."""
    return habits.monthly_compliance(
        sessions.workout_sessions(stage_sets(spark, data_dir))
    )


def split_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's training days with the weekly split."""
    return habits.split_adherence(stage_sets(spark, data_dir))


def calf_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's calf training days with the weekly schedule."""
    return habits.calf_schedule(stage_sets(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each athlete's first training month."""
    return habits.retention_cohorts(stage_sets(spark, data_dir))


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active athletes for every training date."""
    return habits.active_athletes(stage_sets(spark, data_dir))


def similar_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's approximate five nearest neighbours by exercises logged."""
    return community.similar_athletes(stage_sets(spark, data_dir))


def frequent_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of exercises that are frequently trained on the same day."""
    return community.frequent_routines(stage_sets(spark, data_dir))


def next_load_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the next target weight and reps for each athlete and exercise."""
    cleaned_sets = nullify_typos(mistyped_set_scores(stage_sets(spark, data_dir)))
    return coaching.next_load_advice(
        sessions.session_totals(cleaned_sets), read_exercise_plan(spark, data_dir)
    )


def progress_by_weight_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's progress rate while gaining, losing or maintaining body weight."""
    return coaching.progress_by_weight_phase(
        session_totals(spark, data_dir), weight_phases(spark, data_dir)
    )
