"""Parsing and validation of the hand-edited CSV files stored as text in uploads.

Fields are matched by exact header name, using the last occurrence of a duplicate name. Empty lines
and extra fields are ignored; missing columns and missing or empty fields are null. Each file is split
into records in the task that reads it, so parsing requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    stack,
    when,
)

from chalkbook.functions import csv_text
from chalkbook.functions.coercion import cast_error_reason, cast_field
from chalkbook.schemas import LOGS, UPLOADS_SCHEMA, LogSpec

_UPLOAD_METADATA_COLUMNS = ("upload_id", "athlete_id", "uploaded_at")


def read_log_files(spark: SparkSession, path: str, athlete_id: int = 1) -> DataFrame:
    """Present ``workout_log.csv`` and ``weight_log.csv`` files as one upload per athlete.

    The two files lie in ``folder`` itself, and then belong to ``athlete_id``, or in subfolders
    named ``athlete_id=<number>``.
    """
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*_log.csv")
    athlete_id_col = (
        col("athlete_id") if "athlete_id" in files_df.columns else lit(athlete_id)
    )
    csv_columns = (
        F.max(when(col("file.file_name") == f"{log.name}.csv", col("value"))).alias(
            log.upload_column
        )
        for log in LOGS
    )
    return (
        files_df.select(
            athlete_id_col.cast("long").alias("athlete_id"),
            "value",
            col("_metadata").alias("file"),
        )
        .groupBy("athlete_id")
        .agg(
            F.max("file.file_modification_time")
            .cast("timestamp_ntz")
            .alias("uploaded_at"),
            *csv_columns,
        )
        .withColumn("upload_id", col("athlete_id"))
        .select(*UPLOADS_SCHEMA.names)
    )


def parse_text_records(uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Return one row per CSV record, with ``record_no`` and the log's columns as unvalidated strings.

    Upload metadata columns are preserved.
    """
    return _explode_csv_lines(uploads, log).filter(col("record_no") > 0)


def parse_upload_lines(uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Parse, cast and validate uploaded files in one pass, so that a load reads the CSV text only once.

    Every upload yields at least one row. Rows where ``is_record`` is true hold the log's typed columns.
    ``fits`` is false if a record has an invalid value or the file is null.
    """
    is_record = coalesce(col("record_no") > 0, lit(False))
    is_invalid = is_record & coalesce(*_rejection_reasons(log).values()).isNotNull()
    typed_columns = (
        cast_field(field, log.text_limits.get(field.name)).alias(field.name)
        for field in log.fields
    )
    return _explode_csv_lines(
        uploads.withColumn("has_file", col(log.upload_column).isNotNull()), log
    ).select(
        *_UPLOAD_METADATA_COLUMNS,
        is_record.alias("is_record"),
        (col("has_file") & ~is_invalid).alias("fits"),
        *typed_columns,
    )


def select_typed_records(lines: DataFrame, log: LogSpec) -> DataFrame:
    """Select the data records from ``parse_upload_lines`` output, with ``upload_id`` and the raw table's columns."""
    return lines.filter("is_record").select("upload_id", *log.schema.names)


def validate_files(lines: DataFrame) -> DataFrame:
    """Aggregate ``parse_upload_lines`` output into a ``record_count`` and ``loadable`` flag per upload."""
    return lines.groupBy(*_UPLOAD_METADATA_COLUMNS).agg(
        count_if("is_record").alias("record_count"), bool_and("fits").alias("loadable")
    )


def rejected_values(uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Return one row per invalid value that prevents a file from loading, with its location and rejection reason."""
    reasons = _rejection_reasons(log)
    unpivoted = stack(
        lit(len(reasons)),
        *(arg for name in reasons for arg in (lit(name), name, reasons[name])),
    )
    return (
        parse_text_records(uploads, log)
        .withColumn("table_name", lit(log.name))
        .select(
            "upload_id",
            "table_name",
            "record_no",
            unpivoted.alias("column_name", "raw_value", "reason"),
        )
        .filter("reason IS NOT NULL")
    )


def _rejection_reasons(log: LogSpec) -> dict[str, Column]:
    return {
        field.name: cast_error_reason(field, log.text_limits.get(field.name))
        for field in log.fields
    }


def _explode_csv_lines(uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Explode CSV text into at least one row per upload. ``record_no`` is 0 for the header, or null if there is none."""
    csv_columns = {log_spec.upload_column for log_spec in LOGS}
    passthrough_columns = [name for name in uploads.columns if name not in csv_columns]
    csv_column = log.upload_column
    header_indexes = {
        f"{name}_place": csv_text.find_header_index("header", name)
        for name in log.columns
    }
    return (
        uploads.withColumn("header", csv_text.parse_header(csv_column))
        .withColumns(header_indexes)
        .select(
            *passthrough_columns,
            *header_indexes,
            posexplode_outer(csv_text.split_records(csv_column)).alias(
                "record_no", "line"
            ),
        )
        .withColumn("fields", csv_text.split_fields("line"))
        .withColumns(
            {name: get("fields", col(f"{name}_place")) for name in log.columns}
        )
        .select(
            *passthrough_columns,
            col("record_no").cast("long"),
            *(csv_text.unquote_field(name).alias(name) for name in log.columns),
        )
    )
