"""SparkSession factory with the recommended configuration for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up unreferenced checkpoints while the application is running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state tracks every line seen, so checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs rerun the same plans, which would evict each other from a small codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down plans that are built in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "sparseatoms",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. All jobs also work with a user-provided session.

    If `master` is omitted, it is determined by `spark-submit`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
