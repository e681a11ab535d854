"""Metrics for course authors: block difficulty and student progression through blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    desc,
    expr,
    row_number,
    struct,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.functions.ratios import percent
from attemptlake.operators.ordered import time_slice, with_lags
from attemptlake.workspace import checkpoint_df

# Inclusive bounds on the percentage of correct answers for a block to count as balanced.
BALANCED_PCT = (40, 50)

# Sort order for a student's attempts: 'run' sorts before 'submit' in the same microsecond.
ATTEMPT_ORDER = ["created_at", "attempt_type"]


def attempts_with_block(attempts: DataFrame) -> DataFrame:
    """Filter to attempts that reference a block and rename that column to ``block_id``."""
    return attempts.filter(attempt.has_block()).withColumnRenamed(
        "lis_result_sourcedid", "block_id"
    )


def graded_block_submits(attempts: DataFrame) -> DataFrame:
    """Return the submits that have both a block and a verdict."""
    return attempts_with_block(attempts).filter(attempt.is_graded_submit())


def block_difficulty(attempts: DataFrame) -> DataFrame:
    """Compute each block's success rate and classify it as hard, balanced or easy."""
    low, high = BALANCED_PCT
    band_expr = f"""
        case when graded_cnt = 0 then null
             when correct_cnt * 100 < graded_cnt * {low} then 'hard'
             when correct_cnt * 100 > graded_cnt * {high} then 'easy'
             else 'balanced' end"""
    return (
        attempts_with_block(attempts)
        .groupBy("block_id")
        .agg(
            count("*").alias("attempt_cnt"),
            countDistinct("user_id").alias("user_cnt"),
            count("is_correct").alias("graded_cnt"),
            count_if("is_correct").alias("correct_cnt"),
        )
        .withColumn("correct_pct", percent(col("correct_cnt"), col("graded_cnt")))
        .withColumn("band", expr(band_expr))
    )


def trial_run_effect(attempts: DataFrame) -> DataFrame:
    """Compare per-block success rates of graded submits with and without a run directly before."""
    lagged_attempts = with_lags(
        attempts_with_block(attempts).select(
            "user_id", "block_id", "is_correct", *ATTEMPT_ORDER
        ),
        keys=["user_id", "block_id"],
        order=ATTEMPT_ORDER,
        slices=time_slice(attempts),
        lags={"type_before": ("attempt_type", 1)},
    )
    was_tested = expr("type_before <=> 'run'")
    conditions = {"tested": was_tested, "untested": ~was_tested}
    counts = [
        count_if(condition).alias(f"{label}_cnt")
        for label, condition in conditions.items()
    ]
    success_rates = [
        percent(count_if(condition & col("is_correct")), count_if(condition)).alias(
            f"{label}_correct_pct"
        )
        for label, condition in conditions.items()
    ]
    return (
        lagged_attempts.filter(attempt.is_graded_submit())
        .groupBy("block_id")
        .agg(*counts, *success_rates)
    )


def top_failed_blocks(attempts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` blocks by students with only incorrect submits that week."""
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("stuck_users"), "block_id"
    )
    return (
        graded_block_submits(attempts)
        .groupBy(
            clock.week_start(attempt.day()).alias("week_start"), "block_id", "user_id"
        )
        .agg(bool_or("is_correct").alias("solved"))
        .groupBy("week_start", "block_id")
        .agg(
            count_if(~col("solved")).alias("stuck_users"), count("*").alias("user_cnt")
        )
        .filter("stuck_users > 0")
        .withColumn("sort_rank", row_number().over(rank_window))
        .filter(col("sort_rank") <= top_n)
        .select("week_start", "sort_rank", "block_id", "stuck_users", "user_cnt")
    )


def block_dropoff(attempts: DataFrame, idle_days: int = 14) -> DataFrame:
    """Count the students last seen on each block at least ``idle_days`` before the data ends."""
    visits = checkpoint_df(
        attempts_with_block(attempts)
        .groupBy("user_id", "block_id")
        .agg(
            F.max("created_at").alias("last_at"),
            F.max(when(attempt.is_submit(), col("created_at"))).alias("last_submit_at"),
            bool_or(attempt.is_solution()).alias("solved"),
        )
    )
    # If two visits end in the same microsecond, treat the one ending with a submit as later.
    last_visits = (
        visits.groupBy("user_id")
        .agg(
            F.max(struct("last_at", "last_submit_at", "block_id", "solved")).alias(
                "visit"
            )
        )
        .select("visit.*")
    )
    max_date = visits.agg(F.max("last_at").cast("date")).scalar()
    dropoffs = last_visits.filter(
        datediff(max_date, col("last_at").cast("date")) >= idle_days
    )
    return (
        visits.select("block_id")
        .unionByName(dropoffs.select("block_id", "solved"), allowMissingColumns=True)
        .groupBy("block_id")
        .agg(
            count_if(col("solved").isNull()).alias("user_cnt"),
            count("solved").alias("left_cnt"),
            count_if(~col("solved")).alias("left_unsolved_cnt"),
        )
    )


def block_transitions(attempts: DataFrame) -> DataFrame:
    """Count the occurrences and distinct students of each block-to-block transition."""
    lagged_attempts = with_lags(
        attempts_with_block(attempts).select(
            "user_id", col("block_id").alias("to_block"), *ATTEMPT_ORDER
        ),
        keys=["user_id"],
        order=ATTEMPT_ORDER,
        slices=time_slice(attempts),
        lags={"from_block": ("to_block", 1)},
    )
    outgoing_total = F.sum("move_cnt").over(Window.partitionBy("from_block"))
    return (
        lagged_attempts.filter("from_block != to_block")
        .groupBy("from_block", "to_block")
        .agg(count("*").alias("move_cnt"), countDistinct("user_id").alias("user_cnt"))
        .withColumn("share", col("move_cnt") / outgoing_total)
    )
