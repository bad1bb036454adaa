"""SparkSession builder and the default configuration that the jobs expect."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins already salt their hot keys; AQE handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write a few table partitions concurrently without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Long-running streams checkpoint in every batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Filings can arrive arbitrarily late, so deduplication state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A model needs hundreds of generated classes; cache them for later fits and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several milliseconds for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partitions come from ``spark-submit``."""
    config = {**SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("deedstat").config(map=config).getOrCreate()
