"""Spark session setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writing many small partitions is bound by file count, not size, so AQE should not coalesce below the core count.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run compiles more classes than the default codegen cache holds, and retries and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streams never drop late rows, so their state grows with the number of keys and should be stored off-heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("lauter").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``settings`` that cannot be set per query."""
    child = spark.newSession()
    for key, value in {
        **dict(spark.conf.getAll.items() - child.conf.getAll.items()),
        **settings,
    }.items():
        child.conf.set(key, value)
    return child
