"""Load uploaded CSV files into the raw tables.

Each file is a full snapshot of an athlete's log, so the latest loadable file supersedes all earlier
ones. Files are parsed once into typed Parquet. Validation, latest-file selection and row loading
all read that output, so no join carries CSV text.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, struct, when

from chalkbook.concurrency import run_concurrently
from chalkbook.operators.relational import (
    sort_merge_join,
    lookup_join,
    filter_by_keys,
    union_all,
)
from chalkbook.plans.journal import Journal
from chalkbook.schemas import LOGS, LogSpec
from chalkbook.scratch import materialize, temporary_snapshots
from chalkbook.sources.tables import StoredTable, TableSpec
from chalkbook.sources.uploads import (
    validate_files,
    parse_upload_lines,
    select_typed_records,
)
from chalkbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_OUTCOMES = TableSpec(
    "load_outcomes",
    """upload_id bigint, athlete_id bigint, uploaded_at timestamp_ntz,
    table_name string, status string, rows_loaded bigint""",
    key=("upload_id", "table_name"),
)

_ATHLETE_KEY = ["athlete_id"]


def load_uploads(
    warehouse: Warehouse, uploads: DataFrame, logs: Sequence[LogSpec] = LOGS
) -> DataFrame:
    """Overwrite the raw tables of ``logs`` with each uploader's latest loadable file.

    An uploader with no loadable file keeps their existing rows, so a bad upload never erases a log.
    Merged feed entries are retained unless the athlete's file supersedes them. Returns the outcome
    of every file, which is also written to the audit layer.
    """
    warehouse.create()

    def load_log(log: LogSpec, lines_df: DataFrame, outcomes_df: DataFrame) -> None:
        raw_table = warehouse.raw(log)
        files_table = warehouse.standing_files(log)
        files_df = latest_loaded_files(outcomes_df, log)
        rows_df = select_file_rows(lines_df, files_df, log)
        if not raw_table.is_blank:
            athletes_without_file = materialize(
                sort_merge_join(
                    outcomes_df.select(*_ATHLETE_KEY).distinct(),
                    files_df,
                    _ATHLETE_KEY,
                    "anti",
                )
            )
            rows_df = rows_df.unionByName(
                filter_by_keys(
                    raw_table.read(), athletes_without_file, _ATHLETE_KEY, hot_keys=True
                )
            )
            if (
                entries_df := Journal(warehouse, log).replay(raw_table, files_df)
            ) is not None:
                rows_df = rows_df.unionByName(
                    lookup_join(entries_df, athletes_without_file, _ATHLETE_KEY, "anti")
                )
            files_df = union_all(
                [
                    files_df,
                    files_table.read_matching(athletes_without_file, _ATHLETE_KEY),
                ]
            )
        files_table.replace(files_df.withColumn("rows_before", lit(None)))
        _log_load_summary("Loaded", raw_table.replace(rows_df), outcomes_df, log)

    return _parse_and_store(warehouse, uploads, logs, load_log)


def reload_athletes(
    warehouse: Warehouse,
    uploads: DataFrame,
    *logs: LogSpec,
    count_replaced: bool = False,
) -> DataFrame:
    """Replace the raw rows of only those athletes who uploaded a loadable file, even an empty one.

    A file older than the athlete's current file is ignored, and merged feed entries newer than
    the file are retained. Returns the outcome of every file.

    The raw table is read only if ``count_replaced`` is set, to record the counts that ``summarize_reloads`` needs.
    """

    def reload_log(log: LogSpec, lines_df: DataFrame, outcomes_df: DataFrame) -> None:
        raw_table = warehouse.raw(log)
        incoming_df = latest_loaded_files(outcomes_df, log)
        files_df = _upsert_current_files(
            warehouse.standing_files(log),
            incoming_df,
            raw_table.read() if count_replaced else None,
        )
        rows_df = select_file_rows(lines_df, files_df, log)
        if (
            entries_df := Journal(warehouse, log).replay(
                raw_table, files_df, only_owners=True
            )
        ) is not None:
            rows_df = rows_df.unionByName(entries_df)
        _log_load_summary(
            "Reloaded", raw_table.merge(rows_df, remove=files_df), outcomes_df, log
        )

    return _parse_and_store(warehouse, uploads, logs, reload_log)


def append_uploads(
    warehouse: Warehouse, uploads: DataFrame, logs: Sequence[LogSpec] = LOGS
) -> DataFrame:
    """Append the records of every loadable file to the raw tables and return the outcome of every file.

    Each table is written in a single commit. This is not idempotent: a rerun appends the records again.
    """
    warehouse.create()

    def append_log(log: LogSpec, lines_df: DataFrame, outcomes_df: DataFrame) -> None:
        rows_df = select_file_rows(lines_df, loaded_files(outcomes_df, log), log)
        _log_load_summary(
            "Appended", warehouse.raw(log).append(rows_df), outcomes_df, log
        )

    return _parse_and_store(warehouse, uploads, logs, append_log)


def append_rows(warehouse: Warehouse, df: DataFrame, log: LogSpec) -> int:
    """Append rows to a raw table as is, without deduplication, and return the number appended."""
    row_count = warehouse.raw(log).append(df).count()
    logger.info("Appended %d rows to %s", row_count, log.name)
    return row_count


@contextmanager
def parsed_uploads(
    uploads: DataFrame, logs: Sequence[LogSpec] = LOGS
) -> Iterator[dict[LogSpec, DataFrame]]:
    """Yield each log's ``parse_upload_lines`` output, stored in the shared scratch directory until the context exits."""
    with temporary_snapshots(uploads.sparkSession) as snapshot:
        parsed_dfs = run_concurrently(
            uploads.sparkSession,
            lambda log: snapshot(parse_upload_lines(uploads, log)),
            logs,
        )
        yield dict(zip(logs, parsed_dfs, strict=True))


def compute_file_outcomes(lines_by_log: Mapping[LogSpec, DataFrame]) -> DataFrame:
    """Return one row per upload and log, with its ``status`` and ``rows_loaded``.

    An upload's files load in the order of ``lines_by_log``. Once one has ``failed``, the rest are
    ``skipped``, but files already ``loaded`` are not rolled back.
    """
    validated_df = union_all(
        validate_files(lines_by_log[log]).withColumns(
            {"table_name": lit(log.name), "step": lit(step)}
        )
        for step, log in enumerate(lines_by_log)
    )
    preceding_files_window = (
        Window.partitionBy("upload_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(~bool_and("loadable").over(preceding_files_window), "skipped")
        .when(col("loadable"), "loaded")
        .otherwise("failed")
    )
    return validated_df.withColumn("status", status).select(
        "upload_id",
        "athlete_id",
        "uploaded_at",
        "table_name",
        "status",
        when(col("status") == "loaded", col("record_count"))
        .otherwise(0)
        .alias("rows_loaded"),
    )


def loaded_files(outcomes_df: DataFrame, log: LogSpec) -> DataFrame:
    """Return the outcomes of a log's successfully loaded files."""
    return outcomes_df.filter(
        (col("table_name") == log.name) & (col("status") == "loaded")
    )


def latest_loaded_files(outcomes_df: DataFrame, log: LogSpec) -> DataFrame:
    """Return the ``uploaded_at`` and ``upload_id`` of each athlete's latest loaded file for a log."""
    return (
        loaded_files(outcomes_df, log)
        .groupBy(*_ATHLETE_KEY)
        .agg(F.max(_upload_order_key()).alias("file"))
        .select(*_ATHLETE_KEY, "file.*")
    )


def select_file_rows(
    lines_df: DataFrame, files_df: DataFrame, log: LogSpec
) -> DataFrame:
    """Return the raw rows of the uploads listed in ``files_df``, given their ``parse_upload_lines`` output."""
    matched_df = lookup_join(
        select_typed_records(lines_df, log),
        files_df.select("upload_id"),
        ["upload_id"],
        "semi",
        hot_keys=False,
    )
    return matched_df.drop("upload_id")


def summarize_reloads(raw_sets_df: DataFrame, current_files_df: DataFrame) -> DataFrame:
    """Return the outcome of each athlete's latest workout file reload: ``replaced``, ``added`` or ``kept``."""
    counts_df = raw_sets_df.groupBy(*_ATHLETE_KEY).agg(
        count("*").alias("rows_after"), F.sum("reps").alias("reps_after")
    )
    metric_cols = ["rows_before", "rows_after", "reps_after"]
    outcome = (
        when(col("upload_id").isNull(), "kept")
        .when(col("rows_before") > 0, "replaced")
        .otherwise("added")
    )
    return (
        union_all([counts_df, current_files_df.filter("rows_before IS NOT NULL")])
        .groupBy(*_ATHLETE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("upload_id", *metric_cols)))
        .withColumn("rows_before", coalesce("rows_before", "rows_after"))
        .fillna(0, metric_cols)
        .select(*_ATHLETE_KEY, outcome.alias("outcome"), "upload_id", *metric_cols)
    )


def _parse_and_store(
    warehouse: Warehouse,
    uploads: DataFrame,
    logs: Sequence[LogSpec],
    write_log: Callable[[LogSpec, DataFrame, DataFrame], None],
) -> DataFrame:
    """Parse the uploads, record their outcomes in the audit layer, call ``write_log`` per log, and return the outcomes."""
    with parsed_uploads(uploads, logs) as lines_by_log:
        outcomes_df = warehouse.table("audit", LOAD_OUTCOMES).merge(
            compute_file_outcomes(lines_by_log)
        )
        run_concurrently(
            warehouse.spark,
            lambda log: write_log(log, lines_by_log[log], outcomes_df),
            logs,
        )
    return outcomes_df


def _upsert_current_files(
    files_table: StoredTable, incoming_df: DataFrame, raw_df: DataFrame | None
) -> DataFrame:
    """Upsert incoming files that are newer than the stored ones, and return the incoming files that are now current.

    This commits before the raw rows are replaced, so the previous row counts survive a rerun.
    """
    existing_df = files_table.read_matching(incoming_df, _ATHLETE_KEY).select(
        *_ATHLETE_KEY, _upload_order_key().alias("known")
    )
    is_not_older = col("known").isNull() | (_upload_order_key() >= col("known"))
    current_df = materialize(
        sort_merge_join(incoming_df, existing_df, _ATHLETE_KEY, "left").filter(
            is_not_older
        )
    )
    new_df = current_df.filter(~_upload_order_key().eqNullSafe(col("known")))
    if raw_df is None:
        files_table.merge(new_df.withColumn("rows_before", lit(None)))
    else:
        previous_counts_df = raw_df.groupBy(*_ATHLETE_KEY).agg(
            count("*").alias("rows_before")
        )
        files_table.merge(
            sort_merge_join(new_df, previous_counts_df, _ATHLETE_KEY, "left").fillna(
                0, "rows_before"
            )
        )
    return current_df


def _upload_order_key() -> Column:
    return struct("uploaded_at", "upload_id")


def _log_load_summary(
    action: str, written_df: DataFrame, outcomes_df: DataFrame, log: LogSpec
) -> None:
    rejected_df = outcomes_df.filter(
        (col("table_name") == log.name) & (col("status") == "failed")
    )
    logger.info(
        "%s %d rows into %s and rejected %d files",
        action,
        written_df.count(),
        log.name,
        rejected_df.count(),
    )
