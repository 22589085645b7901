"""Entry points that run the streaming jobs on a data directory.

Each job processes all available files and returns its output table. Rerunning with the same ``target``
resumes from the checkpoint and processes only new files. ``target`` defaults to a new shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkbook.models.queries import stage_sets
from chalkbook.periods import FEED_DATE
from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG
from chalkbook.sources.inputs import stream_feed, stream_uploads
from chalkbook.sources.warehouse import Warehouse
from chalkbook.streaming import histories, loads, totals
from chalkbook.streaming.runner import StreamRunner


def stream_upload_loads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest uploads into both raw tables and return the files currently loaded for each athlete."""
    return loads.start_raw_tables_stream(
        _create_runner(spark, target), stream_uploads(spark, data_dir)
    ).finish()


def stream_stage_sets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean new sets and write each entry to a staging table exactly once."""
    return totals.start_staged_sets_stream(
        _create_runner(spark, target), _read_workout_stream(spark, data_dir)
    ).finish()


def stream_workout_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain session totals, updating past sessions when backdated sets arrive."""
    return totals.start_sessions_stream(
        _create_runner(spark, target), _read_workout_stream(spark, data_dir)
    ).finish()


def stream_hourly_entries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor the feed with hourly counts of deliveries, entries, athletes, and backdated and invalid sets."""
    return totals.start_hourly_entries_stream(
        _create_runner(spark, target), _read_workout_stream(spark, data_dir)
    ).finish()


def stream_training_weigh_ins(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join each training day to that day's first weigh-in, regardless of arrival order."""
    feeds = _read_workout_stream(spark, data_dir), _read_weight_stream(spark, data_dir)
    return totals.start_training_weigh_ins_stream(
        _create_runner(spark, target), *feeds
    ).finish()


def stream_daily_weight(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the rolling body-weight trend, recomputing it when backdated readings arrive."""
    return histories.start_weight_trend_stream(
        _create_runner(spark, target), _read_weight_stream(spark, data_dir)
    ).finish()


def stream_progress(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = FEED_DATE,
) -> DataFrame:
    """Track the days since each series last progressed, handling out-of-order sets."""
    return histories.start_progress_stream(
        _create_runner(spark, target), _read_workout_stream(spark, data_dir), as_of
    ).finish()


def stream_record_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each new set that exceeds the athlete's previous best, including the historical log."""
    history_df = stage_sets(spark, data_dir)
    return histories.start_record_alerts_stream(
        _create_runner(spark, target), _read_workout_stream(spark, data_dir), history_df
    ).finish()


def stream_gym_visits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each athlete's entries into gym visits using an inactivity gap."""
    return histories.start_gym_visits_stream(
        _create_runner(spark, target), _read_workout_stream(spark, data_dir)
    ).finish()


def _create_runner(spark: SparkSession, target: str | None) -> StreamRunner:
    return StreamRunner(Warehouse(spark, target))


def _read_workout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, data_dir, WORKOUT_LOG)


def _read_weight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, data_dir, WEIGHT_LOG)
