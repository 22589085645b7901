"""Type 2 slowly changing dimension (SCD) history of log lines, preserving the versions that reloads overwrite."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.types import StructType

from chalkbook.operators.ordered import number_rows
from chalkbook.operators.relational import lookup_join
from chalkbook.plans.load import compute_file_outcomes, loaded_files, parsed_uploads
from chalkbook.schemas import LogSpec
from chalkbook.scratch import materialize, materialize_as_parquet
from chalkbook.sources.tables import TableSpec
from chalkbook.sources.uploads import select_typed_records
from chalkbook.sources.warehouse import Warehouse

_VALIDITY_SCHEMA = """copies bigint, from_upload_id bigint, valid_from timestamp_ntz,
    to_upload_id bigint, valid_to timestamp_ntz"""


def write_history(warehouse: Warehouse, uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Overwrite a log's history table with the result of ``build_line_history`` and return its rows."""
    spec = TableSpec(
        log.name, StructType([*log.schema, *StructType.fromDDL(_VALIDITY_SCHEMA)])
    )
    return warehouse.table("history", spec).replace(build_line_history(uploads, log))


def build_line_history(uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Return one row per athlete, line and run of consecutive loadable files with the same number of ``copies``.

    A row is valid from the first file of its run until the first file after the run, if there is one.
    """
    line_cols = log.schema.names
    with parsed_uploads(uploads, [log]) as lines_by_log:
        loaded_df = materialize(
            loaded_files(compute_file_outcomes(lines_by_log), log).select(
                "athlete_id", "uploaded_at", "upload_id"
            )
        )
        files_df = materialize(
            number_rows(loaded_df, ["athlete_id"], ["uploaded_at", "upload_id"])
        )
        line_counts_df = (
            select_typed_records(lines_by_log[log], log)
            .groupBy("upload_id", *line_cols)
            .agg(count("*").alias("copies"))
        )
        file_numbers_df = files_df.selectExpr("upload_id", "row_no AS file_no")
        file_lines_df = materialize_as_parquet(
            lookup_join(line_counts_df, file_numbers_df, ["upload_id"], hot_keys=False)
        )
    # Gaps and islands: file_no - row_no is constant within a run of consecutive files.
    intervals_df = (
        number_rows(file_lines_df, [*line_cols, "copies"], ["file_no"])
        .groupBy(*line_cols, "copies", col("file_no") - col("row_no"))
        .agg(F.min("file_no").alias("from_no"), (F.max("file_no") + 1).alias("to_no"))
    )
    for bound in ("from", "to"):
        bound_files_df = files_df.toDF(
            "athlete_id", f"valid_{bound}", f"{bound}_upload_id", f"{bound}_no"
        )
        intervals_df = lookup_join(
            intervals_df,
            bound_files_df,
            ["athlete_id", f"{bound}_no"],
            "left",
            hot_keys=False,
        )
    return intervals_df.select(
        *line_cols, "copies", "from_upload_id", "valid_from", "to_upload_id", "valid_to"
    )


def log_as_of(history_df: DataFrame, log: LogSpec, as_of: datetime) -> DataFrame:
    """Reconstruct a log's raw rows from the files uploaded up to and including ``as_of``."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    valid_df = history_df.filter(
        (col("valid_from") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )
    return valid_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *log.schema.names
    )
