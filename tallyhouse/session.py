"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files, since long-running streams checkpoint in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with ``conf_overrides`` applied on top of the default configuration.

    Set the master, cluster size and ``spark.checkpoint.dir`` through ``spark-submit``.
    """
    conf = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=conf).getOrCreate()
