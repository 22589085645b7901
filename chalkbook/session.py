"""SparkSession builder with defaults tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Args:
        cores: Number of cores to use in local mode. By default ``spark-submit`` sets the master.
        extra_conf: Additional Spark configuration, which overrides the defaults.
    """
    conf = dict(_SPARK_CONF)
    if cores:
        conf["spark.master"] = f"local[{cores}]"
        conf["spark.sql.shuffle.partitions"] = str(cores)
        # The logs compress to a few bytes per row, so even small files benefit from multiple tasks.
        conf["spark.sql.files.openCostInBytes"] = "256k"
    conf.update(extra_conf or {})
    return SparkSession.builder.appName("chalkbook").config(map=conf).getOrCreate()
