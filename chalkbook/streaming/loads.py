"""Streaming ingestion of uploads into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from chalkbook.operators.relational import spread
from chalkbook.plans.load import reload_athletes
from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG
from chalkbook.sources.tables import TableSpec
from chalkbook.streaming.runner import LiveTable, StreamRunner

_LOGS_BY_KIND = {"workout": WORKOUT_LOG, "weight": WEIGHT_LOG}
_LOADED_FILE_TYPE = (
    "struct<uploaded_at: timestamp_ntz, upload_id: bigint, rows_loaded: bigint>"
)

LOADED_FILES = TableSpec(
    "loaded_files",
    f"athlete_id bigint, upload_count bigint, workout {_LOADED_FILE_TYPE}, weight {_LOADED_FILE_TYPE}",
    key=("athlete_id",),
    layout=("athlete_id",),
    arrives_laid_out=True,
)


def start_raw_tables_stream(runner: StreamRunner, uploads_df: DataFrame) -> LiveTable:
    """Load each athlete's latest valid files into the raw tables. The returned table lists those files.

    Invalid files, and files that arrive after a newer one, are ignored. The loaded-files table is
    committed last, so a replayed batch repeats the same replacements.
    """
    warehouse = runner.warehouse
    warehouse.create()
    loaded_files_table = runner.table(LOADED_FILES)

    def process_batch(batch_df: DataFrame, position: int) -> None:
        load_results_df = reload_athletes(
            warehouse, spread(batch_df, "upload_id"), *_LOGS_BY_KIND.values()
        )
        updates_df = (
            loaded_files_table.read_matching(load_results_df, ["athlete_id"])
            .unionByName(_to_loaded_files(load_results_df))
            .groupBy("athlete_id")
            .agg(
                F.sum("upload_count").alias("upload_count"),
                *(F.max(kind).alias(kind) for kind in _LOGS_BY_KIND),
            )
        )
        loaded_files_table.merge(updates_df, position=position)

    def read_loaded_files() -> DataFrame:
        columns = {}
        for kind in _LOGS_BY_KIND:
            columns[f"{kind}_upload_id"] = col(f"{kind}.upload_id")
            columns[f"{kind}_rows"] = coalesce(f"{kind}.rows_loaded", lit(0))
        return loaded_files_table.read().withColumns(columns).drop(*_LOGS_BY_KIND)

    return LiveTable(
        runner.once_per_batch(uploads_df, loaded_files_table, process_batch),
        read_loaded_files,
    )


def _to_loaded_files(load_results_df: DataFrame) -> DataFrame:
    """Map per-file load results to the ``LOADED_FILES`` schema, counting each upload on its workout file."""
    loaded_file = when(
        col("status") == "loaded", struct("uploaded_at", "upload_id", "rows_loaded")
    )
    return load_results_df.select(
        "athlete_id",
        (col("table_name") == WORKOUT_LOG.name).cast("long").alias("upload_count"),
        *(
            when(col("table_name") == log.name, loaded_file).alias(kind)
            for kind, log in _LOGS_BY_KIND.items()
        ),
    )
