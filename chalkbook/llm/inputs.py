"""Readers for the corpus tables in a data directory. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chalkbook.sources.versions import get_file_system

# Parquet files split only at row group boundaries, and a file up to this size may have a single row group.
_ROW_GROUP_BYTES = 128 * 1024**2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, one row per document: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A table stored as one small file is repartitioned across all cores, since text processing is expensive per row.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    hadoop_path, fs = get_file_system(spark, path)
    status = fs.getFileStatus(hadoop_path(path))
    if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, one row per vector: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
