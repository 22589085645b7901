"""Size thresholds that control execution strategy, read from the Spark session configuration."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer configuration key and its default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Larger groups are split across tasks, unless they are a tiny fraction of the table (see ``find_skewed_groups``).
# The default exceeds the number of rows a single person would log.
MAX_GROUP_ROWS = IntSetting("spark.chalkbook.maxGroupRows", 50_000)

# Lookup tables above this uncompressed size are shuffled instead of broadcast.
MAX_BROADCAST_BYTES = IntSetting("spark.chalkbook.maxBroadcastBytes", 16 * 1024**2)

# Maximum compressed bytes of log data per file scan task and per coalesced shuffle partition.
MAX_SCAN_BYTES = IntSetting("spark.chalkbook.maxScanBytes", 8 * 1024**2)
MAX_COALESCED_BYTES = IntSetting("spark.chalkbook.maxCoalescedBytes", 16 * 1024**2)


def limit_task_sizes(spark: SparkSession) -> None:
    """Cap the session's scan and shuffle partition sizes for log data. Lower values are left unchanged.

    Spark sizes tasks by compressed bytes. A workout set takes under 4 bytes on disk but over 100 in an
    aggregation or sort, so a default 128 MB split would need gigabytes of memory. Spark has no
    per-table equivalent and reads these settings only at execution time, so they are not restored.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": MAX_SCAN_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": MAX_COALESCED_BYTES,
    }
    for conf_key, limit in limits.items():
        if _parse_byte_size(spark.conf.get(conf_key)) > limit.of(spark):
            spark.conf.set(conf_key, str(limit.of(spark)))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
