"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat the same small plans, so generated code is cached and shared across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_SETTINGS = {
    # Streaming state grows with the number of wells and pumps, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def open_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with ``local_cores``."""
    builder = SparkSession.builder.appName("fieldmart").config(map=_SETTINGS)
    if local_cores is None:
        builder = builder.config(map=_CLUSTER_SETTINGS)
    else:
        builder = (
            builder.master(f"local[{local_cores}]").config(
                "spark.sql.shuffle.partitions", local_cores
            )
            # Listing local files on the driver is faster than launching a parallel listing job.
            .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 4096)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
