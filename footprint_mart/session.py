"""SparkSession configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A hub warehouse can account for a third of all rows, so split skewed join partitions even if
    # that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load generates more classes than the default cache of 100; streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each stream runs in its own session; isolation would stop them sharing generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site per column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("footprint-mart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
