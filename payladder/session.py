"""SparkSession setup for the CLI. The library itself uses whichever session the caller provides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Joins rely on adaptive query execution to choose broadcasts from runtime statistics and to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when partitions are within this size, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow a small cached batch to be coalesced into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile longer methods, which a plan with many roles or steps can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A quarter close generates several hundred classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column multiplies the Py4J calls needed to build it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName("payladder")
        .config(map={**_SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )
