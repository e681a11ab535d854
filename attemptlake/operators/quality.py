"""Data quality checks on validated rows: duplicates, late arrivals and inconsistent values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    min_by,
    trim,
    when,
    zeroifnull,
)

from attemptlake.functions import attempt, clock
from attemptlake.functions.ratios import percent
from attemptlake.operators.calendar import with_day
from attemptlake.schema import ATTEMPT_KEY

# The daily job starts this long after the end of the reporting day.
RUN_DELAY = timedelta(hours=7)


def late_arrival_cutoff(day: Column, run_delay: timedelta = RUN_DELAY) -> Column:
    """Return the timestamp at or after which a row arrives too late for its day's run."""
    return day.cast("timestamp_ntz") + clock.interval(clock.DAY + run_delay)


def report_dashboard_gap(staged: DataFrame) -> DataFrame:
    """Reconcile the report's metrics with the dashboard's for each day.

    The report includes duplicates and divides true verdicts by submits. The dashboard uses only
    the first row per key and divides true verdicts by all non-null verdicts.
    """
    key_stats = staged.groupBy(*ATTEMPT_KEY).agg(
        count("*").alias("copies"),
        count_if("is_correct").alias("true_copies"),
        min_by("is_correct", "src_pos").alias("is_correct"),
    )
    submit_cnt = F.sum(when(attempt.is_submit(), col("copies")))
    return (
        with_day(key_stats)
        .groupBy("dt")
        .agg(
            F.sum("copies").alias("report_attempts"),
            count("*").alias("dashboard_attempts"),
            (F.sum("copies") - count("*")).alias("repeat_cnt"),
            zeroifnull(percent(F.sum("true_copies"), submit_cnt)).alias("report_pct"),
            percent(count_if("is_correct"), count("is_correct")).alias("dashboard_pct"),
        )
    )


def late_arrival_profile(
    staged: DataFrame, run_delay: timedelta = RUN_DELAY
) -> DataFrame:
    """Count the attempts and users each daily run misses, using each attempt's earliest arrival."""
    arrived_at = col("arrived_at")
    created_at = col("created_at")
    arrivals = staged.groupBy(*ATTEMPT_KEY).agg(
        F.min("received_at").alias("arrived_at")
    )
    user_days = (
        with_day(arrivals)
        .groupBy("dt", "user_id")
        .agg(
            count("*").alias("attempts"),
            count_if(arrived_at >= late_arrival_cutoff(col("dt"), run_delay)).alias(
                "late"
            ),
            count_if(arrived_at < created_at).alias("early"),
            F.max(clock.seconds_between(created_at, arrived_at)).alias("delay"),
        )
    )
    return user_days.groupBy("dt").agg(
        F.sum("attempts").alias("attempt_cnt"),
        F.sum("late").alias("late_cnt"),
        count_if(col("late") == col("attempts")).alias("missed_users"),
        F.sum("early").alias("early_cnt"),
        F.max("delay").alias("max_delay_seconds"),
    )


def audit_stored_attempts(attempts: DataFrame) -> DataFrame:
    """Count the stored rows that fail each consistency or completeness check, per day."""

    def is_missing(column: str) -> Column:
        return expr(f"{column} is null or {column} = ''")

    violations = {
        "graded_run_cnt": attempt.is_run() & attempt.has_verdict(),
        "ungraded_submit_cnt": attempt.is_submit() & ~attempt.has_verdict(),
        "blank_user_cnt": trim("user_id") == "",
        "no_client_cnt": is_missing("oauth_consumer_key"),
        "no_block_cnt": is_missing("lis_result_sourcedid"),
        "undeliverable_cnt": attempt.is_graded_submit()
        & is_missing("lis_outcome_service_url"),
    }
    counts = [count_if(condition).alias(name) for name, condition in violations.items()]
    return (
        with_day(attempts).groupBy("dt").agg(count("*").alias("attempt_cnt"), *counts)
    )
