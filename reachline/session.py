"""Spark session configuration for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default cache holds, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The jobs add no per-session jars, and a class loader per session slows code generation down.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state has a row per subscriber, which should not have to fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("reachline").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
