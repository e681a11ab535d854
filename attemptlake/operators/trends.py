"""Seasonality, trends and gaps in daily activity.

Attempts are aggregated by day first, so window sizes are bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    hour,
    lag,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    try_divide,
    var_pop,
    weekday,
    when,
    zeroifnull,
)

from attemptlake.functions import attempt, clock
from attemptlake.operators.calendar import fill_missing_days, with_day
from attemptlake.operators.dashboard import daily_activity


def weekday_profile(attempts: DataFrame) -> DataFrame:
    """Return average DAU and attempts per weekday, counting days without activity as zero."""
    return (
        fill_missing_days(daily_activity(attempts))
        .groupBy(clock.iso_weekday(F.col("dt")).alias("iso_weekday"))
        .agg(
            count("*").alias("day_cnt"),
            avg("dau").alias("avg_dau"),
            avg("attempt_cnt").alias("avg_attempts"),
        )
    )


def dau_attempts_correlation(attempts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of daily attempts on DAU.

    Statistics that are undefined for a constant series are null.
    """
    stddev_product = sqrt(var_pop("dau") * var_pop("attempt_cnt"))
    return daily_activity(attempts).agg(
        count("*").alias("day_cnt"),
        try_divide(covar_pop("dau", "attempt_cnt"), stddev_product).alias(
            "correlation"
        ),
        regr_slope("attempt_cnt", "dau").alias("slope"),
        regr_intercept("attempt_cnt", "dau").alias("intercept"),
    )


def activity_trend(attempts: DataFrame) -> DataFrame:
    """Return DAU and daily attempts with 7-day moving averages and week-over-week ratios."""
    date_window = Window.orderBy("dt")
    rolling_window = date_window.rowsBetween(-6, 0)
    metrics = {"dau": "dau", "attempts": "attempt_cnt"}
    return fill_missing_days(daily_activity(attempts)).select(
        "*",
        *[
            avg(col).over(rolling_window).alias(f"{name}_avg7")
            for name, col in metrics.items()
        ],
        *[
            try_divide(col, lag(col, 7).over(date_window)).alias(f"{name}_week_ratio")
            for name, col in metrics.items()
        ],
    )


def activity_anomalies(
    attempts: DataFrame, weeks: int = 4, dip: float = 0.5, spike: float = 1.5
) -> DataFrame:
    """Flag daily metrics that are below ``dip`` or above ``spike`` times their baseline.

    The baseline is the median for the same weekday over the preceding ``weeks`` weeks, so later
    days never change an earlier day's result.
    """
    metric_window = Window.partitionBy("metric").orderBy("dt")
    weekly_lags = [
        lag("observed", 7 * week).over(metric_window) for week in range(1, weeks + 1)
    ]
    observed = F.col("observed")
    baseline = F.col("baseline")
    flag = when(observed < dip * baseline, "dip").when(
        observed > spike * baseline, "spike"
    )
    return (
        fill_missing_days(daily_activity(attempts))
        .withColumnRenamed("attempt_cnt", "attempts")
        .unpivot("dt", ["dau", "attempts"], "metric", "observed")
        .withColumn("past", sort_array(array(*weekly_lags)))
        .filter("past[0] is not null")
        .withColumn(
            "baseline", (get("past", (weeks - 1) // 2) + get("past", weeks // 2)) / 2
        )
        .select(
            "dt",
            "metric",
            "observed",
            "baseline",
            flag.otherwise("normal").alias("flag"),
        )
    )


def hourly_load_profile(attempts: DataFrame) -> DataFrame:
    """Count attempts, students and peak submits per minute for each of the week's 168 hours."""
    with_time_slots = attempts.withColumns(
        {
            "cell": weekday(attempt.day()) * 24 + hour("created_at"),
            "minute": clock.slot(F.col("created_at"), clock.MINUTE),
        }
    )
    user_counts = (
        with_time_slots.groupBy("cell", "user_id")
        .agg(count("*").alias("attempts"))
        .drop("user_id")
    )
    submits_per_minute = (
        with_time_slots.filter(attempt.is_submit())
        .groupBy("cell", "minute")
        .agg(count("*").alias("submits"))
    )
    week_hours = attempts.sparkSession.range(0, 7 * 24, 1, 1).selectExpr(
        "int(id) as cell"
    )
    return (
        week_hours.unionByName(user_counts, allowMissingColumns=True)
        .unionByName(submits_per_minute, allowMissingColumns=True)
        .groupBy(
            expr("int(cell div 24 + 1) as iso_weekday"),
            expr("cell % 24 as hour_of_day"),
        )
        .agg(
            zeroifnull(F.sum("attempts")).alias("attempt_cnt"),
            count("attempts").alias("user_cnt"),
            zeroifnull(F.max("submits")).alias("peak_minute_submits"),
        )
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into scopes 'all' (consumer key nulled) and 'client' (if it has a key)."""
    scopes = "if(oauth_consumer_key is null, array('all'), array('all', 'client'))"
    return df.withColumn("scope", explode(expr(scopes))).withColumn(
        "oauth_consumer_key", expr("if(scope = 'client', oauth_consumer_key, null)")
    )


def missing_day_gaps(attempts: DataFrame) -> DataFrame:
    """Find date ranges with no attempts between two active days, overall and per client."""
    partition_cols = ["scope", "oauth_consumer_key"]
    scope_window = Window.partitionBy(*partition_cols).orderBy("dt")
    prev_active_day = lag("dt").over(scope_window)
    return (
        explode_scopes(with_day(attempts).groupBy("oauth_consumer_key", "dt").count())
        .groupBy(*partition_cols, "dt")
        .agg(F.sum("count").alias("attempts"))
        .select(
            *partition_cols,
            date_add(prev_active_day, 1).alias("gap_start"),
            date_sub("dt", 1).alias("gap_end"),
            (datediff("dt", prev_active_day) - 1).cast("bigint").alias("day_cnt"),
            lag("attempts").over(scope_window).alias("attempts_before"),
            F.col("attempts").alias("attempts_after"),
        )
        .filter("day_cnt > 0")
    )
