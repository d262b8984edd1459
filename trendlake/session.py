"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"

# Results do not depend on these settings, so the library also works with an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires here, so store it on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes; caching them lets later steps reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def single_machine_settings(cores: int) -> dict[str, str]:
    """Return config overrides for local mode, where Spark's cluster defaults only add overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{cores}g",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing a few thousand local directories on the driver is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    app_name: str = "trendlake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master URL and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
