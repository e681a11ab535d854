"""Sessionization: split each user's attempts wherever inactivity exceeds the session gap.

Attempts in one time slot as wide as the gap always share a session. They are therefore
pre-aggregated by slot, and only the slots, whose count is bounded by the time range, are sorted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, when

from attemptlake.functions import attempt, clock
from attemptlake.workspace import checkpoint_df

SESSION_GAP = timedelta(minutes=30)


def study_sessions(attempts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its start, end, attempt counts and distinct block count."""
    slot = clock.slot(col("created_at"), gap).alias("slot")
    slot_blocks = checkpoint_df(
        attempts.groupBy("user_id", slot, attempt.block().alias("block_id")).agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("attempt_cnt"),
            count_if(attempt.is_submit()).alias("submit_cnt"),
            count_if(attempt.is_solution()).alias("correct_cnt"),
        )
    )
    span_aggs = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    slots = _with_session_start(
        slot_blocks.groupBy("user_id", "slot").agg(*span_aggs), gap
    )
    return (
        slot_blocks.join(
            slots.select("user_id", "slot", "session_start"), ["user_id", "slot"]
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            *[
                F.sum(name).alias(name)
                for name in ("attempt_cnt", "submit_cnt", "correct_cnt")
            ],
            countDistinct("block_id").alias("block_cnt"),
        )
    )


def session_changes(
    existing: DataFrame, new_attempts: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the upserts and deletes that apply ``new_attempts`` to the ``existing`` sessions.

    Emits a row for each new or updated session, and a row marked ``is_deleted`` for each existing
    session that was merged into one with an earlier start.
    """
    spans = existing.withColumnsRenamed(
        {"session_start": "first_at", "session_end": "last_at"}
    )
    partials = _build_partial_sessions(new_attempts, gap).unionByName(
        spans, allowMissingColumns=True
    )
    session_window = Window.partitionBy("user_id", "session_start")
    return (
        _with_session_start(partials, gap)
        .select(
            "user_id",
            col("first_at").alias("session_start"),
            F.max("last_at").over(session_window).alias("session_end"),
            *[
                F.sum(name).over(session_window).alias(name)
                for name in ("attempt_cnt", "submit_cnt")
            ],
            (col("first_at") != col("session_start")).alias("is_deleted"),
            col("slot").isNull().alias("was_known"),
            (count("slot").over(session_window) > 0).alias("has_grown"),
        )
        .filter("has_grown and (was_known or not is_deleted)")
        .drop("was_known", "has_grown")
        .distinct()
    )


def _build_partial_sessions(
    attempts: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one partial session per user and slot, with its time range and counts."""
    return attempts.groupBy(
        "user_id", clock.slot(col("created_at"), gap).alias("slot")
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        count("*").alias("attempt_cnt"),
        count_if(attempt.is_submit()).alias("submit_cnt"),
    )


def _with_session_start(partials: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_start`` to possibly overlapping ``first_at`` to ``last_at`` intervals."""
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    max_prev_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (col("first_at") - max_prev_end <= clock.interval(gap)).eqNullSafe(
        True
    )
    return partials.withColumn(
        "session_start", when(~within_gap, col("first_at"))
    ).withColumn("session_start", F.max("session_start").over(user_window))
