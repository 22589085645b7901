"""Entry points for the warehouse jobs that run against a data directory.

Each job writes to ``target`` (by default a new directory under the shared scratch directory) and
returns the stored data or a summary of it. Merge jobs first create their target table from the
logs if it does not already exist in ``target``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chalkbook.concurrency import run_concurrently
from chalkbook.models import marts, weight
from chalkbook.models.queries import session_totals, stage_sets, stage_weights
from chalkbook.operators.relational import union_all
from chalkbook.periods import REPORT_DATE
from chalkbook.plans import build, export, history, load, merge, reconcile
from chalkbook.plans.journal import Journal
from chalkbook.quality.accounting import compare_freshness
from chalkbook.schemas import LOGS, WEIGHT_LOG, WORKOUT_LOG, LogSpec
from chalkbook.sources.inputs import read_feed, read_log, read_uploads, sql_relation
from chalkbook.sources.tables import StoredTable
from chalkbook.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both CSV files for every athlete, rebuild all models, and return their row counts."""
    warehouse = Warehouse(spark, target)
    build.full_refresh(warehouse, read_uploads(spark, data_dir))
    return build.relation_row_counts(warehouse)


def load_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both logs from the uploads and return each file's load outcome and row count."""
    return load.load_uploads(
        Warehouse(spark, target), read_uploads(spark, data_dir)
    ).drop("uploaded_at")


def load_workout_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw sets with each athlete's latest valid workout file."""
    return _load_single_log(Warehouse(spark, target), data_dir, WORKOUT_LOG)


def load_weight_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw readings with each athlete's latest valid body-weight file."""
    return _load_single_log(Warehouse(spark, target), data_dir, WEIGHT_LOG)


def load_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every set in the feed to the raw table. Not idempotent: reruns create duplicates."""
    warehouse = Warehouse(spark, target)
    raw_table = _ensure_raw_table(warehouse, data_dir, WORKOUT_LOG)
    load.append_rows(warehouse, read_feed(spark, data_dir, WORKOUT_LOG), WORKOUT_LOG)
    return raw_table.read()


def athlete_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the raw sets of athletes who uploaded a file and summarize the changes per athlete."""
    warehouse = Warehouse(spark, target)
    raw_table = _ensure_raw_table(warehouse, data_dir, WORKOUT_LOG)
    load.reload_athletes(
        warehouse, read_uploads(spark, data_dir), WORKOUT_LOG, count_replaced=True
    )
    return load.summarize_reloads(
        raw_table.read(), warehouse.standing_files(WORKOUT_LOG).read()
    )


def csv_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every valid uploaded file to the raw tables. Not idempotent: reruns create duplicates."""
    warehouse = _ensure_raw_tables(Warehouse(spark, target), data_dir)
    load.append_uploads(warehouse, read_uploads(spark, data_dir))
    return union_all(
        warehouse.raw(log).read().select(lit(log.name).alias("table_name"), "*")
        for log in LOGS
    )


def log_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the validity interval of each record across an athlete's workout file uploads."""
    return history.write_history(
        Warehouse(spark, target), read_uploads(spark, data_dir), WORKOUT_LOG
    )


def warehouse_reconcile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile all tables with the logs, uploads and feeds, and return a per-athlete inventory."""
    warehouse = _ensure_raw_tables(Warehouse(spark, target), data_dir)
    feeds = {log: read_feed(spark, data_dir, log) for log in LOGS}
    reconcile.reconcile(warehouse, read_uploads(spark, data_dir), feeds)
    return reconcile.athlete_inventory(warehouse)


def build_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build two staging views and three marts directly on the source logs and return their row counts."""
    warehouse = Warehouse(spark, target)
    build.build_models(
        warehouse, sources={log: sql_relation(spark, data_dir, log) for log in LOGS}
    )
    return build.model_row_counts(warehouse)


def mart_freshness(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the feed without a rebuild and report, per athlete, whether the mart lags the staging view."""
    warehouse = Warehouse(spark, target)
    _ensure_raw_table(warehouse, data_dir, WORKOUT_LOG)
    sets = build.publish_staging(warehouse, WORKOUT_LOG)
    mart = warehouse.mart(marts.SESSION_MART).create_if_absent(
        lambda: marts.session_mart_rows(sets)
    )
    merge.ingest_feed(warehouse, read_feed(spark, data_dir, WORKOUT_LOG), WORKOUT_LOG)
    return compare_freshness(
        spark.table(build.staging_view_name(warehouse, WORKOUT_LOG)),
        spark.table(mart.catalog_name),
    )


def session_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the session mart and label each session as inserted, updated or unchanged."""
    warehouse = Warehouse(spark, target)
    sets = stage_sets(spark, data_dir)
    mart = warehouse.mart(marts.SESSION_MART).create_if_absent(
        lambda: marts.session_mart_rows(sets)
    )
    _write_feed_to_journal(warehouse, data_dir, WORKOUT_LOG)
    merge.merge_sessions(warehouse)
    return merge.session_merge_outcomes(mart.read(internal=True))


def records_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into the record mart and return the sessions whose personal-record status changed."""
    warehouse = Warehouse(spark, target)
    mart = warehouse.mart(marts.RECORD_MART)
    mart.create_if_absent(
        lambda: marts.build_record_mart(session_totals(spark, data_dir, by_series=True))
    )
    _write_feed_to_journal(warehouse, data_dir, WORKOUT_LOG)
    merge.merge_records(warehouse)
    return merge.changed_personal_records(mart.read(internal=True))


def daily_weight_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into the weight mart, recomputing the averages affected by backdated readings."""
    warehouse = Warehouse(spark, target)
    readings = stage_weights(spark, data_dir)
    mart = warehouse.mart(marts.WEIGHT_MART).create_if_absent(
        lambda: weight.daily_weight(readings)
    )
    _write_feed_to_journal(warehouse, data_dir, WEIGHT_LOG)
    merge.merge_weights(warehouse)
    return mart.read()


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Export the five reports as JSON and return per-athlete record counts from the output files."""
    reports = export.build_reports_from_logs(
        stage_sets(spark, data_dir), stage_weights(spark, data_dir), as_of
    )
    return export.count_report_records(
        export.export_dashboard(reports, Warehouse(spark, target).folder("dashboard"))
    )


def warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Ingest the feeds without a rebuild, then return four reports from the marts and the set log from staging."""
    warehouse = _ensure_raw_tables(Warehouse(spark, target), data_dir)
    if any(
        warehouse.mart(spec).is_blank
        for spec in (marts.WEIGHT_MART, marts.SESSION_MART, marts.RECORD_MART)
    ):
        build.build_models(warehouse)
    run_concurrently(
        spark,
        lambda log: merge.ingest_feed(warehouse, read_feed(spark, data_dir, log), log),
        LOGS,
    )
    return export.union_reports(export.build_warehouse_reports(warehouse, as_of))


def _load_single_log(warehouse: Warehouse, data_dir: str, log: LogSpec) -> DataFrame:
    load.load_uploads(warehouse, read_uploads(warehouse.spark, data_dir), [log])
    return warehouse.raw(log).read()


def _ensure_raw_table(warehouse: Warehouse, data_dir: str, log: LogSpec) -> StoredTable:
    return warehouse.raw(log).create_if_absent(
        lambda: read_log(warehouse.spark, data_dir, log)
    )


def _ensure_raw_tables(warehouse: Warehouse, data_dir: str) -> Warehouse:
    run_concurrently(
        warehouse.spark, lambda log: _ensure_raw_table(warehouse, data_dir, log), LOGS
    )
    return warehouse


def _write_feed_to_journal(warehouse: Warehouse, data_dir: str, log: LogSpec) -> None:
    Journal(warehouse, log).record(read_feed(warehouse.spark, data_dir, log))
