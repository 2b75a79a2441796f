"""Spark session configuration for CLI jobs.

The library works with any session. These settings only improve performance and don't affect
results.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Checkpoints are written and read with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Long-running streams and iterative jobs would otherwise fill the checkpoint folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming deduplication state (seen IDs) on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to the deployment."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
