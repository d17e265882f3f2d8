"""SparkSession setup for the CLI. Library functions work with any session passed to them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, every stream restart would recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # A daily part has one directory per source; listing a few dozen on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("feedloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
