"""Build the Spark session for the CLI and isolated sessions for jobs with config overrides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many steps exceed the default codegen cache size of 100 classes, which would force
    # recompilation for every day or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would also force recompilation on every stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark sends listeners a plan description on every adaptive query execution (AQE) update.
    "spark.sql.ui.explainMode": "simple",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library also works with any other session, in any time zone."""
    builder = SparkSession.builder.appName("attemptlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(overrides or {})}).getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with ``spark``'s config plus ``overrides``, isolated from other queries.

    Static configs keep the values set at Spark startup.
    """
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as exc:
                if key in overrides or exc.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session
