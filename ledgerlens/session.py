"""A SparkSession configured for the ledger and report jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (partition coalescing and
# skew-join splitting at run time), UTC as the session zone so dates never
# shift, and no web UI.  The report's window stages do far more work per byte
# than a typical stage, so small partitions are worth a task of their own.
# Streams keep their state in RocksDB, outside the executors' heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerlens",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
