"""Default SparkSession configuration. The jobs also run on any session you provide."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # If a landing payload has duplicate JSON keys, keep the last value.
    ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-user streaming state grows with the user base, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this cap, partition discovery launches one task per partition directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Loads reuse the same few hundred small plans across tables and runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, making them far slower than Spark's fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "holdfast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
