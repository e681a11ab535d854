"""Student metrics for tutors: progress, effort per block, and submit bursts (likely guessing)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    max_by,
    posexplode,
    sequence,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.operators.blocks import attempts_with_block
from attemptlake.operators.calendar import with_day
from attemptlake.operators.ordered import slice_width, time_slice


def student_progress(attempts: DataFrame) -> DataFrame:
    """Summarize each user's attempts, blocks tried and solved, active days and longest streak."""
    user_window = Window.partitionBy("user_id").orderBy("dt")
    is_consecutive = datediff("dt", lag("dt").over(user_window)).eqNullSafe(1)
    activity_stats = (
        with_day(attempts)
        .groupBy("user_id", "dt")
        .agg(
            count_if(attempt.is_run()).alias("run_cnt"),
            count_if(attempt.is_submit()).alias("submit_cnt"),
            count_if(attempt.is_solution()).alias("correct_cnt"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .withColumn("streak_start", when(~is_consecutive, col("dt")))
        .withColumn(
            "streak", datediff("dt", F.max("streak_start").over(user_window)) + 1
        )
        .groupBy("user_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("run_cnt", "submit_cnt", "correct_cnt")
            ],
            count("*").alias("active_days"),
            F.max("streak").cast("bigint").alias("longest_streak"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    block_stats = (
        attempts.groupBy("user_id", attempt.block().alias("block_id"))
        .agg(bool_or(attempt.is_solution()).alias("solved"))
        .groupBy("user_id")
        .agg(
            count("block_id").alias("blocks_tried"),
            expr("count(block_id) filter (where solved)").alias("blocks_solved"),
        )
    )
    return activity_stats.join(block_stats, "user_id").select(
        *[
            "user_id",
            "run_cnt",
            "submit_cnt",
            "correct_cnt",
            "blocks_tried",
            "blocks_solved",
        ],
        *["active_days", "longest_streak", "first_at", "last_at"],
    )


def attempts_to_solve(attempts: DataFrame) -> DataFrame:
    """Compute the runs, submits and seconds each user spent on each block until it was solved.

    The same aggregation runs in two stages, within each time slice and then across slices, so a
    user with many attempts on one block does not overload a single task.
    """
    keys = ["user_id", "block_id"]
    events = attempts_with_block(attempts).select(
        *keys,
        time_slice(attempts).alias("slice"),
        col("created_at").alias("first_at"),
        when(attempt.is_solution(), col("created_at")).alias("solved_at"),
        attempt.is_run().cast("int").alias("run_cnt"),
        attempt.is_submit().cast("int").alias("submit_cnt"),
    )
    solve_stats = _aggregate_until_solved(
        _aggregate_until_solved(events, [*keys, "slice"]), keys
    )
    seconds = clock.seconds_between(col("first_at"), col("solved_at"))
    return solve_stats.withColumn("seconds_to_solve", seconds)


def _aggregate_until_solved(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by ``keys``, excluding rows that start after the group's first solution."""
    return (
        df.withColumn("solved_at", F.min("solved_at").over(Window.partitionBy(*keys)))
        .filter("solved_at is null or first_at <= solved_at")
        .groupBy(*keys)
        .agg(
            F.min("first_at").alias("first_at"),
            F.min("solved_at").alias("solved_at"),
            F.sum("run_cnt").alias("run_cnt"),
            F.sum("submit_cnt").alias("submit_cnt"),
        )
    )


def submit_bursts(
    attempts: DataFrame, span: timedelta = clock.MINUTE, burst_size: int = 10
) -> DataFrame:
    """Find users with at least ``burst_size`` submits within ``span``, and their peak window.

    Submits are counted per time slice. Those in the last ``span`` of a slice are replicated into
    the next one, so windows that cross a slice boundary are complete.
    """
    ts = col("created_at")
    width = max(span, slice_width(attempts))
    slice_ids = sequence(
        clock.slot(ts, width), clock.slot(ts + clock.interval(span), width)
    )
    submits = attempts.filter(attempt.is_submit()).select(
        "user_id",
        clock.slot(ts, clock.MICROSECOND).alias("tick"),
        posexplode(slice_ids).alias("hops", "slice"),
    )
    # Subtracting two running counts takes linear time; a sliding frame is recomputed for every row.
    slice_window = Window.partitionBy("user_id", "slice").orderBy("tick")
    to_current = slice_window.rangeBetween(Window.unboundedPreceding, 0)
    before_span = slice_window.rangeBetween(
        Window.unboundedPreceding, -(span // clock.MICROSECOND)
    )
    window_counts = (
        submits.withColumn(
            "size", count("*").over(to_current) - count("*").over(before_span)
        )
        .filter("hops = 0")
        .groupBy("user_id", "size")
        .agg(count("*").alias("submits"), F.min("tick").alias("tick"))
    )
    return (
        window_counts.groupBy("user_id")
        .agg(
            F.sum("submits").alias("submit_cnt"),
            F.sum(when(col("size") >= burst_size, col("submits"))).alias(
                "burst_submit_cnt"
            ),
            F.max("size").alias("peak_cnt"),
            clock.slot_start(max_by("tick", "size"), clock.MICROSECOND).alias(
                "peak_at"
            ),
        )
        .filter(col("peak_cnt") >= burst_size)
    )
