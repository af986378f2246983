"""Spark session setup for the CLI. The library's results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column takes as long as building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study or a stream runs more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds custom classes, and per-session class loaders force every stream to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size, memory and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallymill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
