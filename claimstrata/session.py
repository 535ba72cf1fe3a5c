"""SparkSession builder with recommended settings for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streams accept arbitrarily late data and never evict keys, so store their state on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 reducers Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A build compiles far more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, not results."""
    builder = SparkSession.builder.appName("claimstrata")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
