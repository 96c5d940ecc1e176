"""SparkSession construction with settings suited to reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only once it is measured small), splits
# skewed join partitions and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced (or skewed ones split) towards this size,
    # so a generous spark.sql.shuffle.partitions fits any input size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Per-key streaming state (one entry per key of the copy) lives on local
    # disk in RocksDB instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "parity", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the default settings, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
