"""Recommended Spark session configuration for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# AQE broadcasts a join side only when runtime statistics allow it, and splits skewed partitions otherwise.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Streaming and iterative jobs execute the same small plans repeatedly. With these settings, each plan is compiled once
# rather than once per stream or batch, and building a Column takes one JVM call instead of four.
REPEATED_PLAN_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state holds one key per order, so keep it on disk in RocksDB and use changelog checkpointing.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A table partitioned by day has hundreds of directories, and listing them on the driver is faster than launching a job.
# Write cost depends on file count rather than data size, so even small outputs should be spread across all cores.
PARTITION_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}

# Concurrent writers let a task that covers only a few days keep one file open per day, avoiding a sort and spill.
MAX_OPEN_FILES = 16
UNSHUFFLED_WRITE_SETTINGS = PARTITION_SETTINGS | {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
}

# Order lines grow to about ten times their Parquet size once exploded into rows carrying the order's IDs. With the
# default split size, a task sorting these rows for a shuffle would spill.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and resource sizing to the deployment."""
    return SparkSession.builder.appName("sectorpulse").config(
        map=BATCH_SETTINGS | REPEATED_PLAN_SETTINGS
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, without overriding any that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
