"""Engagement metrics: rolling active users, new and returning users, and retention cohorts.

All three start from each user's distinct active days or weeks, so a per-user window holds at most
one row per day, regardless of how many attempts the user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from attemptlake.functions import clock
from attemptlake.functions.ratios import percent
from attemptlake.operators.calendar import fill_missing_days, with_day

# Rolling window length in days for each metric.
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def _count_users_by_activity_gap(attempts: DataFrame, max_gap: int) -> DataFrame:
    """Count each day's users by days since their previous and until their next active day.

    Gaps are capped at ``max_gap`` days. ``since`` is null on a user's first active day.
    """
    user_window = Window.partitionBy("user_id").orderBy("dt")
    prev_gap = datediff("dt", lag("dt").over(user_window))
    next_gap = datediff(lead("dt").over(user_window), "dt")
    return (
        with_day(attempts)
        .select("user_id", "dt")
        .distinct()
        .select(
            "dt",
            when(prev_gap > max_gap, max_gap).otherwise(prev_gap).alias("since"),
            least(next_gap, lit(max_gap)).alias("until"),
        )
        .groupBy("dt", "since", "until")
        .count()
    )


def _count_users_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, count, 0))")


def rolling_active_users(attempts: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU, trailing 30-day MAU and stickiness for each day.

    A user enters a window's count on an active day and leaves it one window length later, unless
    active again in between. A running sum of these deltas avoids a distinct count per window.
    """
    deltas = []
    for name, days in TRAILING_DAYS.items():
        deltas.append(
            _count_users_where(f"since is null or since > {days}").alias(
                f"enter_{name}"
            )
        )
        deltas.append(_count_users_where(f"until > {days}").alias(f"leave_{name}"))
    daily = (
        _count_users_by_activity_gap(attempts, max(TRAILING_DAYS.values()) + 1)
        .groupBy("dt")
        .agg(*deltas)
    )

    def running_sum(delta_col: str, lag_days: int) -> Column:
        window = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -lag_days)
        return zeroifnull(F.sum(delta_col).over(window))

    active_user_cols = [
        (running_sum(f"enter_{name}", 0) - running_sum(f"leave_{name}", days)).alias(
            name
        )
        for name, days in TRAILING_DAYS.items()
    ]
    return (
        fill_missing_days(daily)
        .select("dt", *active_user_cols)
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def dau_composition(attempts: DataFrame, lapse_days: int = 7) -> DataFrame:
    """Split DAU into new, continuing and returning users, and count lapsed users.

    A user lapses on the last of ``lapse_days`` inactive days and is returning when next active.
    """
    daily = (
        _count_users_by_activity_gap(attempts, lapse_days + 1)
        .groupBy("dt")
        .agg(
            F.sum("count").alias("dau"),
            _count_users_where("since is null").alias("new_users"),
            _count_users_where(f"since <= {lapse_days}").alias("continuing_users"),
            _count_users_where(f"since > {lapse_days}").alias("returning_users"),
            _count_users_where(f"until > {lapse_days}").alias("will_lapse"),
        )
    )
    lapsed = lag("will_lapse", lapse_days, 0).over(Window.orderBy("dt"))
    return (
        fill_missing_days(daily).withColumn("lapsed_users", lapsed).drop("will_lapse")
    )


def retention_cohorts(attempts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    weekly_active = (
        with_day(attempts)
        .select("user_id", clock.week_start(col("dt")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = (
        weekly_active.withColumn("last_week", F.max("week").over(Window.partitionBy()))
        .groupBy("cohort_week", "last_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("users"))
    )
    weeks = expr("sequence(unix_date(cohort_week), unix_date(last_week), 7)")
    return (
        cohorts.select(
            "cohort_week", "users", posexplode(weeks).alias("week_offset", "week")
        )
        .selectExpr(
            "cohort_week",
            "week_offset",
            "users[cohort_week] as cohort_size",
            "zeroifnull(users[date_from_unix_date(week)]) as active_users",
        )
        .withColumn("retention_pct", percent(col("active_users"), col("cohort_size")))
    )
