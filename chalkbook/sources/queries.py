"""Read and write queries over a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkbook.models.staging import stage_weights
from chalkbook.operators.relational import spread
from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG
from chalkbook.scratch import new_scratch_path
from chalkbook.sources import exports
from chalkbook.sources.inputs import read_log, read_uploads
from chalkbook.sources.uploads import parse_text_records

logger = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded workout files into string columns, regardless of each file's column order."""
    return parse_text_records(
        read_uploads(spark, data_dir).drop("uploaded_at"), WORKOUT_LOG
    )


def csv_folder_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the raw workout log as CSV, replacing any previous export, and read it back with its schema."""
    target = target or new_scratch_path(spark)
    raw_df = read_log(spark, data_dir, WORKOUT_LOG)
    with exports.new_export(spark, target) as export_path:
        exports.write_csv(spread(raw_df, *raw_df.columns), export_path)
    return exports.read_csv(
        spark, exports.latest_export_path(spark, target), WORKOUT_LOG.schema
    )
