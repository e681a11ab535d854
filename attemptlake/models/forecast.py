"""Forecast daily active students and attempts, overall and per client."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.operators.calendar import DayRange, filter_by_days
from attemptlake.operators.trends import explode_scopes

_SCOPE_KEY = ["scope", "oauth_consumer_key"]
_SERIES_KEY = [*_SCOPE_KEY, "metric"]


def forecast_daily_activity(
    attempts: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    level_weeks: int = 4,
    trend_damping: float = 0.5,
) -> DataFrame:
    """Forecast daily activity from ``cutoff`` onward using earlier days, alongside the actuals.

    The forecast is (level + damped trend) * weekday factor. The level is estimated over the last
    ``level_weeks``, and the trend is its change from the preceding period of the same length.
    All three use medians, so they are robust to outliers such as outages or deadline spikes.
    """
    period_days = 7 * level_weeks
    series = _daily_series(attempts, cutoff, -2 * period_days, horizon_days - 1)

    def window_median(expr: str, *partition_by: str) -> Column:
        return median(F.expr(expr)).over(
            Window.partitionBy(*_SERIES_KEY, *map(F.expr, partition_by))
        )

    days_from_midpoint = col("ahead") + (period_days + 1) / 2
    trend = trend_damping * (col("level") - col("old_level")) / period_days
    forecast = (col("level") + trend * days_from_midpoint) * col("factor")
    return (
        series.withColumn("known", F.expr("if(ahead < 0, actual, null)"))
        .withColumn("week_level", window_median("known", "floor(ahead / 7)"))
        .withColumn(
            "factor", window_median("try_divide(known, week_level)", "pmod(ahead, 7)")
        )
        .fillna({"factor": 1.0})
        .withColumns(
            {
                "level": window_median(
                    f"if(ahead >= -{period_days}, try_divide(known, factor), null)"
                ),
                "old_level": window_median(
                    f"if(ahead < -{period_days}, try_divide(known, factor), null)"
                ),
            }
        )
        .filter("ahead >= 0")
        .select(
            *_SERIES_KEY,
            date_add(lit(cutoff), "ahead").alias("dt"),
            "actual",
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )


def _daily_series(
    attempts: DataFrame, cutoff: date, start_offset: int, end_offset: int
) -> DataFrame:
    """Build zero-filled daily metrics for an inclusive range of day offsets from ``cutoff``."""
    day_offset = datediff(attempt.day(), lit(cutoff))
    # Older attempts only establish that a series exists, so collapse them to one row per client.
    user_days = (
        filter_by_days(attempts, DayRange(last=cutoff + end_offset * clock.DAY))
        .groupBy(
            "oauth_consumer_key",
            greatest(day_offset, lit(start_offset - 1)).alias("ahead"),
            when(day_offset >= start_offset, col("user_id")).alias("user_id"),
        )
        .count()
    )
    return (
        explode_scopes(user_days)
        .groupBy(*_SCOPE_KEY, "ahead")
        .agg(
            F.expr(
                "map('dau', count(distinct user_id), 'attempts', sum(count)) as figures"
            )
        )
        .groupBy(*_SCOPE_KEY)
        .agg(F.expr("map_from_entries(collect_list(struct(ahead, figures))) as days"))
        .filter("array_min(map_keys(days)) < 0")
        .withColumn("metric", explode(lit(["dau", "attempts"])))
        .withColumn("ahead", explode(sequence(lit(start_offset), lit(end_offset))))
        .selectExpr(*_SERIES_KEY, "ahead", "zeroifnull(days[ahead][metric]) as actual")
    )
