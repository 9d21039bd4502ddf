"""SparkSession factory with default settings tuned for these jobs."""

import os
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job or micro-batch has more stages than the default codegen cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes or files to its session. With isolation on, every stream would start its own Python workers and
    # compile its own code, and executors would query the driver for every class that the compiler tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of drives, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "platterlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    ``settings`` override the ``spark-submit`` configuration, which in turn overrides ``DEFAULT_SETTINGS``.
    Every job also accepts an externally created session, and no job modifies its session's settings.
    """
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    submit_conf = _load_submit_conf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in (settings or {}) and not submit_conf.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def _load_submit_conf() -> SparkConf:
    # The spark-submit configuration is only available in the JVM it launched, so connect to that JVM first.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
    return SparkConf()
