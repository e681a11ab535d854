"""Shuffle file cleanup, to limit disk usage across consecutive large shuffles."""

from __future__ import annotations

from pyspark.sql import SparkSession

from attemptlake.session import create_isolated_session


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return an isolated session that deletes its executor shuffle files after each action."""
    return create_isolated_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
