"""Recommended Spark session configuration for these jobs.

The library works with any session and never modifies its configuration. Master, memory, shuffle
partition count and ``spark.checkpoint.dir`` are deployment-specific and are not set here.
"""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Use AQE to coalesce small partitions, split skewed ones and broadcast small join inputs.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting fact tables: use a shuffled hash join when build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk in RocksDB, since one record per user would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs add no JARs, and per-session class loaders cause generated code to compile twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "funnelhouse") -> SparkSession.Builder:
    """Create a session builder with the recommended settings, which callers can extend."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
