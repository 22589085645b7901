"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chalkbook.sources.versions import get_file_system


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that the whole cluster shares."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chalkbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/chalkbook-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory for reuse."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint and supports column pruning.

    Prefer this to ``materialize`` for data as large as a full log. The files are deleted on application exit.
    """
    path = new_scratch_path(rows.sparkSession)
    materialized_df = _write_and_read_parquet(rows, path)
    hadoop_path, fs = get_file_system(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path(path))
    return materialized_df


@contextmanager
def temporary_snapshots(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` whose files are deleted when the context exits."""
    path = new_scratch_path(spark)
    try:
        yield lambda rows: _write_and_read_parquet(rows, f"{path}/{uuid.uuid4().hex}")
    finally:
        hadoop_path, fs = get_file_system(spark, path)
        fs.delete(hadoop_path(path), True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
