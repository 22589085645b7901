"""Tests that log scan tasks stay small regardless of the compression ratio."""

from chalkbook.models.queries import session_totals
from chalkbook.settings import MAX_SCAN_BYTES
from chalkbook.sources.warehouse import Warehouse
from tests.rows import lift, write_tables

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
COALESCED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_scan_partition_count_scales_with_log_size(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf(MAX_SCAN_BYTES.name, "100000")
    for num_files in (1, 2, 3):
        data_dir = write_tables(tmp_path, workout_log=[lift(num_files)])
        for start_job in (session_totals, Warehouse):
            set_conf(SPLIT_SIZE, "128m")
            start_job(spark, data_dir)
            assert (
                spark.read.parquet(
                    f"{data_dir}/workout_log.parquet"
                ).rdd.getNumPartitions()
                == num_files
            )
