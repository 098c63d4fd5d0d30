"""SparkSession creation and default configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

QUERY_SETTINGS = {
    # The JVM doesn't JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds with dozens of
    # computed columns. This limit makes Spark split up the generated code, which then runs about three times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries retain per-key state indefinitely, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULTS = QUERY_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ratemill").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_query_settings(
    spark: SparkSession, settings: Mapping[str, str] = QUERY_SETTINGS
) -> None:
    """Apply ``settings`` to an existing session without overriding values that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
