"""Session construction with the settings the library's plans assume."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans are written against: adaptive execution re-plans joins
# from runtime sizes (broadcast only what turns out small), splits skewed
# shuffle partitions, and coalesces small ones.  Times are handled in UTC.
# Streaming state lives in RocksDB, off the JVM heap, so per-key state can
# grow with the number of grant keys rather than with executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "veil", conf: dict | None = None) -> SparkSession:
    """Return a session with RECOMMENDED_CONF applied, then ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
