"""Sketch-based approximate queries, for when an exact scan is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators import sketches
from attemptlake.queries.common import create_empty_lake
from attemptlake.sources.tables import read_attempts, read_staged


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day and estimate active users for any period from the sketches alone."""
    table = create_empty_lake(spark).user_sketches
    table.upsert(sketches.daily_user_sketches(read_attempts(spark, data_dir)))
    return sketches.estimate_active_users(table.read())


def approx_solve_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of solve time for each block."""
    return sketches.solve_time_quantiles(read_attempts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and blocks with at least 0.2% of all attempts."""
    return sketches.heavy_hitters(read_attempts(spark, data_dir))


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored keys and check staged rows against the filter alone."""
    table = create_empty_lake(spark).key_filter
    commit = table.write(sketches.build_bloom_filter(read_attempts(spark, data_dir)))
    probed = sketches.probe_bloom_filter(
        read_staged(spark, data_dir), table.read_commit(commit)
    )
    return probed.select("src_pos", "maybe_stored")
