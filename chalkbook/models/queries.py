"""Entry points that run the core models on a data directory.

Marts are written to the warehouse at ``target`` and read back from it. By default, a new warehouse
is created in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkbook.models import marts, progress, sessions, staging, weight
from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG
from chalkbook.sources.inputs import read_exercise_plan, read_log
from chalkbook.sources.tables import TableSpec
from chalkbook.sources.warehouse import Warehouse


def stage_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sets with their unilateral flag, expected sets and volume."""
    return staging.stage_sets(read_log(spark, data_dir, WORKOUT_LOG))


def stage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned body-weight readings."""
    return staging.stage_weights(read_log(spark, data_dir, WEIGHT_LOG))


def session_totals(
    spark: SparkSession, data_dir: str, *, by_series: bool = False
) -> DataFrame:
    """Return per-session counts, sums and min/max values, the input to most reports.

    With ``by_series``, the same rows are partitioned by series so that a series window needs no further shuffle.
    """
    if by_series:
        return sessions.partitioned_session_totals(
            stage_sets(spark, data_dir), sessions.deal_for_windows
        )
    return sessions.session_totals(stage_sets(spark, data_dir))


def daily_weight(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the weight mart: each reading with its rolling average and change."""
    df = weight.daily_weight(stage_weights(spark, data_dir))
    return _write_and_read_mart(df, marts.WEIGHT_MART, target)


def workout_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the session mart: totals, max and mean weight, and compliance flags."""
    df = marts.session_mart_rows(stage_sets(spark, data_dir))
    return _write_and_read_mart(df, marts.SESSION_MART, target)


def personal_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the record mart: each session with its previous bests, rank and record flag."""
    df = marts.build_record_mart(session_totals(spark, data_dir))
    return _write_and_read_mart(df, marts.RECORD_MART, target)


def session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session with the previous one, with and without counting added sets as progress."""
    return progress.session_progress(session_totals(spark, data_dir))


def planned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sessions against the coach's exercise plan instead of the built-in rules."""
    return sessions.planned_sessions(
        stage_sets(spark, data_dir), read_exercise_plan(spark, data_dir)
    )


def _write_and_read_mart(
    df: DataFrame, spec: TableSpec, target: str | None
) -> DataFrame:
    mart = Warehouse(df.sparkSession, target).mart(spec)
    # The mart is built from the logs only, so no feed entries have been applied yet.
    mart.replace(df, position=0)
    return mart.read()
