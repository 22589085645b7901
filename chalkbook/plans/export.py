"""Build the dashboard's five reports and export them as JSON."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from chalkbook.concurrency import run_concurrently
from chalkbook.models.marts import SESSION_MART, WEIGHT_MART
from chalkbook.models.progress import progress_dates
from chalkbook.models.weight import daily_weight
from chalkbook.operators.ordered import number_rows
from chalkbook.operators.relational import union_all
from chalkbook.plans.build import publish_staging, staging_view_name
from chalkbook.reports.listings import (
    aggregate_report_sessions,
    session_report,
    set_log,
    weight_report,
)
from chalkbook.reports.progress import progress_report
from chalkbook.reports.summary import summary_stats
from chalkbook.schemas import WORKOUT_LOG
from chalkbook.scratch import materialize_as_parquet
from chalkbook.sources.exports import new_export, read_json, write_json
from chalkbook.sources.warehouse import Warehouse

# The combined columns of all five reports.
_REPORT_COLUMNS = """
    athlete_id report row_no date day_type exercise side exercise_label set_number weight_lbs reps volume
    rolling_7d_avg change max_weight total_volume total_reps sets_completed last_progress_date total_sessions
    days_since_progress start_weight current_weight weight_change start_date most_stale most_stale_days
""".split()


def build_warehouse_reports(
    warehouse: Warehouse, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return the five reports of a built warehouse, keyed by name, without modifying any stored table.

    Four reports read the current marts. The log report reads the staging view, so it also includes
    sets loaded since the last build.
    """
    spark = warehouse.spark
    view_name = staging_view_name(warehouse, WORKOUT_LOG)
    sets_df = (
        spark.table(view_name)
        if spark.catalog.tableExists(view_name)
        else publish_staging(warehouse, WORKOUT_LOG)
    )
    readings_df = (
        warehouse.mart(WEIGHT_MART)
        .read(internal=True)
        .withColumnRenamed("row_no", "place_in_day")
    )

    def build_trend() -> DataFrame:
        return number_rows(readings_df, ["athlete_id"], ["logged_date", "place_in_day"])

    return _build_reports(
        readings_df,
        build_trend,
        warehouse.mart(SESSION_MART).read(),
        sets_df,
        as_of,
        in_step=False,
    )


def build_reports_from_logs(
    sets_df: DataFrame, readings_df: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return the five reports computed directly from the logs, keyed by name.

    A scan's file listing is fixed when it is created, so all five reports see the same snapshot.
    """
    return _build_reports(
        readings_df,
        lambda: daily_weight(readings_df),
        aggregate_report_sessions(sets_df),
        sets_df,
        as_of,
        in_step=True,
    )


def export_dashboard(
    reports: Mapping[str, DataFrame], output_path: str, compression: str = "gzip"
) -> dict[str, DataFrame]:
    """Write each report to its own directory and return the reports as read back, keyed by name.

    The previous export is replaced only after all reports have been written. Output files are
    ``*.json.gz``, or plain ``*.json`` when ``compression`` is ``"none"``.
    """
    spark = next(iter(reports.values())).sparkSession
    with new_export(spark, output_path) as export_dir:

        def export_report(name: str) -> DataFrame:
            write_json(reports[name], f"{export_dir}/{name}", compression)
            return read_json(spark, f"{export_dir}/{name}", reports[name].schema)

        return dict(
            zip(reports, run_concurrently(spark, export_report, reports), strict=True)
        )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all five reports, labelling rows by ``report`` and filling missing columns with null."""
    combined_df = union_all(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return combined_df.fillna(1, "row_no").select(*_REPORT_COLUMNS)


def count_report_records(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records per athlete and report."""
    records_df = union_all(
        df.select("athlete_id", lit(name).alias("report"))
        for name, df in reports.items()
    )
    return records_df.groupBy("athlete_id", "report").agg(
        count("*").alias("record_count")
    )


def _build_reports(
    readings_df: DataFrame,
    build_trend: Callable[[], DataFrame],
    sessions_df: DataFrame,
    sets_df: DataFrame,
    as_of: date | None,
    *,
    in_step: bool,
) -> dict[str, DataFrame]:
    """Build the five reports. If ``in_step``, the sessions aggregate exactly ``sets_df``, so their set counts are reused."""
    progress_dates_df = materialize_as_parquet(progress_dates(sessions_df))
    session_counts_df = progress_dates_df.select(
        "athlete_id", col("total_sessions").alias("count")
    )
    set_counts_df = (
        progress_dates_df.select("athlete_id", col("total_sets").alias("count"))
        if in_step
        else None
    )
    builders = {
        "weight": lambda: weight_report(build_trend()),
        "sessions": lambda: session_report(sessions_df, session_counts_df),
        "progress": lambda: progress_report(sessions_df, as_of, progress_dates_df),
        "stats": lambda: summary_stats(
            readings_df, sessions_df, as_of, progress_dates_df
        ),
        "log": lambda: set_log(sets_df, set_counts_df),
    }
    return dict(
        zip(
            builders,
            run_concurrently(
                sets_df.sparkSession, lambda build: build(), builders.values()
            ),
            strict=True,
        )
    )
