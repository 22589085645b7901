"""Batch and streaming readers for input tables, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkbook.operators.relational import spread
from chalkbook.schemas import EXERCISE_PLAN_SCHEMA, UPLOADS_SCHEMA, LogSpec
from chalkbook.settings import limit_task_sizes
from chalkbook.sources.versions import qualify_path

# Approximate micro-batch size when processing a backlog.
DEFAULT_BATCH_BYTES = 8 * 1024**3


def read_log(spark: SparkSession, data_dir: str, log: LogSpec) -> DataFrame:
    """Read a log's raw table."""
    return _read_parquet(spark, data_dir, log.name, log.schema)


def sql_relation(spark: SparkSession, data_dir: str, log: LogSpec) -> str:
    """Return the SQL table reference for a log's raw files, so that a view can query them in place."""
    return f"parquet.`{qualify_path(spark, data_dir)}/{log.name}.parquet`"


def read_feed(spark: SparkSession, data_dir: str, log: LogSpec) -> DataFrame:
    """Read all records in a log's feed, including redeliveries."""
    return _read_parquet(spark, data_dir, log.feed_name, log.feed_schema)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table. Each row holds both of an athlete's logs as CSV text."""
    return spread(
        _read_parquet(spark, data_dir, "log_uploads", UPLOADS_SCHEMA), "upload_id"
    )


def read_exercise_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coach's exercise plan, with one row per exercise."""
    return _read_parquet(spark, data_dir, "exercise_plan", EXERCISE_PLAN_SCHEMA)


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    log: LogSpec,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a log's feed as a file stream."""
    return _read_parquet_stream(
        spark, data_dir, log.feed_name, log.feed_schema, batch_bytes
    )


def stream_uploads(
    spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read the uploads table as a file stream."""
    return _read_parquet_stream(
        spark, data_dir, "log_uploads", UPLOADS_SCHEMA, batch_bytes
    )


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    limit_task_sizes(spark)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _read_parquet_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )
