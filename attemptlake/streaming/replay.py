"""Backfill a streaming job's tables by replaying historical data through it."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from attemptlake.operators.ordered import quantile_boundaries
from attemptlake.sinks.tables import CommitTable
from attemptlake.streaming.job import StreamJob


def replay(
    df: DataFrame,
    order_col: Column,
    job_factory: Callable[[SparkSession, str], StreamJob],
    folder: str,
    deliveries: int = 2,
) -> StreamJob:
    """Replay ``df`` in ``deliveries`` roughly equal batches, ordered by the integer ``order_col``.

    The job stops after each batch and is recreated for the next, recovering its state solely from
    ``folder``.
    """
    spark = df.sparkSession
    for lower, upper in pairwise(
        [None, *quantile_boundaries(df, order_col, deliveries), None]
    ):
        is_above_lower = lit(True) if lower is None else order_col > lower
        batch_df = df.filter(
            is_above_lower if upper is None else is_above_lower & (order_col <= upper)
        )
        job = job_factory(spark, folder)
        landing_table = CommitTable(spark, f"{folder}/landing", job.input_schema)
        landing_table.write(batch_df)
        job.catch_up(landing_table.folder.path)
    return job
