"""Entry points for the dashboard reports that run against a data directory.

``as_of`` is the reference date for calculating days since progress.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkbook.models.queries import session_totals, stage_sets, stage_weights
from chalkbook.models.weight import daily_weight
from chalkbook.periods import REPORT_DATE
from chalkbook.reports import charts, listings, progress, summary
from chalkbook.reports.listings import SearchRequest

SAVED_SEARCHES = (
    SearchRequest("all", "LEF"),
    SearchRequest("pull", "Row"),
    SearchRequest("push", "_"),
    SearchRequest("all", "%"),
    SearchRequest("abs", ""),
    SearchRequest("legs", " calf"),
)


def weight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's readings in date order, with rolling average and change."""
    return listings.weight_report(daily_weight(stage_weights(spark, data_dir)))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's sessions in date order, with exercise labels and the four charted metrics."""
    return listings.session_report(
        listings.aggregate_report_sessions(stage_sets(spark, data_dir))
    )


def set_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's cleaned sets in descending date order."""
    return listings.set_log(stage_sets(spark, data_dir))


def set_log_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[SearchRequest] = SAVED_SEARCHES,
) -> DataFrame:
    """Return the sets that match each search's day type and text."""
    return listings.search_sets(stage_sets(spark, data_dir), searches)


def progress_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the days since each athlete last increased weight, reps or sets for each exercise."""
    return progress.progress_report(session_totals(spark, data_dir), as_of)


def progress_board(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return progress cards by day type, stalest first, with urgency band, caption and bar length."""
    return progress.progress_board(session_totals(spark, data_dir), as_of)


def weight_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's first and latest body weight."""
    return summary.weight_endpoints(stage_weights(spark, data_dir))


def training_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's number of training days and lifetime volume."""
    return summary.training_totals(stage_sets(spark, data_dir))


def most_stale_exercise(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each athlete's exercise with the longest time since an increase in weight or reps."""
    return summary.most_stale_exercise(session_totals(spark, data_dir), as_of)


def summary_stats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each athlete's weight change, training totals and most stale exercise."""
    stats = summary.summary_stats(
        stage_weights(spark, data_dir), session_totals(spark, data_dir), as_of
    )
    return stats.withColumn("total_volume", stats["total_volume"].cast("double"))


def summary_cards(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each athlete's four summary cards, formatted for display."""
    return summary.build_summary_cards(summary_stats(spark, data_dir, as_of))


def exercise_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct exercise labels per athlete and day type, numbered in sort order."""
    return charts.exercise_catalog(stage_sets(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart points for max weight, volume, reps and sets, per athlete and exercise label."""
    return charts.metric_series(session_totals(spark, data_dir))
