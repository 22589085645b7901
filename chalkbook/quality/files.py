"""Validate uploaded files and diff consecutive uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, least, posexplode

from chalkbook.operators.ordered import with_lookback_columns
from chalkbook.operators.relational import sort_merge_join, lookup_join, union_all
from chalkbook.schemas import LOGS, LogSpec
from chalkbook.scratch import materialize
from chalkbook.sources.tables import TableSpec
from chalkbook.sources.uploads import rejected_values, parse_text_records
from chalkbook.sources.warehouse import Warehouse

REJECTED_VALUES = TableSpec(
    "rejected_values",
    "upload_id bigint, table_name string, record_no bigint, column_name string, raw_value string, reason string",
)


def quarantine_rejects(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Quarantine and return every value that prevents a file from loading. Files are validated independently."""
    rejects = union_all(rejected_values(uploads, log) for log in LOGS)
    return warehouse.table("quarantine", REJECTED_VALUES).replace(rejects)


def diff_uploads(uploads: DataFrame, log: LogSpec) -> DataFrame:
    """Count the records kept, added and removed in each file relative to the athlete's previous upload.

    Records are compared as a multiset of text values, so row order and file layout are ignored.
    """
    files = uploads.filter(col(log.upload_column).isNotNull())
    history = materialize(
        with_lookback_columns(
            files.select("upload_id", "athlete_id", "uploaded_at"),
            group=["athlete_id"],
            order=["uploaded_at", "upload_id"],
            places=1,
            columns=lambda window: {
                "previous_upload_id": lag("upload_id").over(window)
            },
        ).select("upload_id", "athlete_id", "previous_upload_id")
    )
    next_uploads = history.dropna().selectExpr(
        "previous_upload_id AS upload_id", "upload_id AS next_upload_id"
    )

    # Parse each file only once, then use its records as both the new side of its own diff and
    # the old side of the next upload's diff.
    records = lookup_join(
        parse_text_records(files, log),
        next_uploads,
        ["upload_id"],
        "left",
        hot_keys=False,
    )
    diff_sides = posexplode(array("upload_id", "next_upload_id")).alias(
        "is_old", "upload_id"
    )
    unchanged_count = least("new_copies", "old_copies")
    changes = (
        records.select(diff_sides, *log.columns)
        .filter("upload_id IS NOT NULL")
        .groupBy("upload_id", *log.columns)
        .agg(
            F.sum(1 - col("is_old")).alias("new_copies"),
            F.sum("is_old").alias("old_copies"),
        )
        .groupBy("upload_id")
        .agg(
            F.sum(unchanged_count).alias("rows_kept"),
            F.sum(col("new_copies") - unchanged_count).alias("rows_added"),
            F.sum(col("old_copies") - unchanged_count).alias("rows_removed"),
        )
    )
    return sort_merge_join(history, changes, ["upload_id"], "left").fillna(
        0, ["rows_kept", "rows_added", "rows_removed"]
    )
