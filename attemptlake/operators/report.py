"""Daily report metrics, computed on each batch as delivered, including duplicate attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    grouping,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.functions.ratios import success_rate
from attemptlake.operators.calendar import fill_missing_days, with_day
from attemptlake.schema import REPORT_METRICS

# Report metrics that can be summed across days, users and clients.
ADDITIVE_METRICS = ["total_attempts", "successful_attempts", "run_cnt", "submit_cnt"]


def attempt_count_aggs() -> list[Column]:
    """Return aggregates for the additive metrics. A true verdict is a success even on a run."""
    return [
        count("*").alias("total_attempts"),
        count_if("is_correct").alias("successful_attempts"),
        count_if(attempt.is_run()).alias("run_cnt"),
        count_if(attempt.is_submit()).alias("submit_cnt"),
    ]


def sum_count_aggs() -> list[Column]:
    """Return aggregates that sum the results of ``attempt_count_aggs``."""
    return [F.sum(name).alias(name) for name in ADDITIVE_METRICS]


def unique_users_agg() -> Column:
    """Return the aggregate for the exact distinct user count."""
    return countDistinct("user_id").alias("unique_users")


def with_success_rate(counts: DataFrame) -> DataFrame:
    """Add ``success_rate`` to aggregated counts. The rate can exceed 100."""
    return counts.withColumn(
        "success_rate", success_rate(col("successful_attempts"), col("submit_cnt"))
    )


def daily_counts(attempts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the report's five counts for each group and day that has attempts."""
    return (
        with_day(attempts)
        .groupBy(*group_cols, "dt")
        .agg(unique_users_agg(), *attempt_count_aggs())
    )


def daily_stats(attempts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the report with one row per day from first to last, zero-filling empty days.

    Pass ``group_cols``, such as the batch column, to get a separate report for each group.
    """
    metrics = with_success_rate(
        fill_missing_days(daily_counts(attempts, group_cols), group_cols)
    )
    day = clock.format_day(col("dt")).alias("created_at")
    return metrics.select(*group_cols, day, *REPORT_METRICS)


def report_totals(staged: DataFrame) -> DataFrame:
    """Count the attempts and days, including empty days, covered by each batch's report."""
    day_cnt = (datediff(F.max("dt"), F.min("dt")) + 1).cast("bigint")
    return (
        with_day(staged)
        .groupBy("batch_date", "dt")
        .count()
        .groupBy("batch_date")
        .agg(
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
            F.sum("count").alias("total_attempts"),
            day_cnt.alias("day_cnt"),
            (day_cnt - count("*")).alias("empty_day_cnt"),
        )
    )


def get_latest_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Return the last sheet row for each well-formed date, preserving null cells."""
    return (
        sheet.filter(clock.parse_day(col("created_at")).isNotNull())
        .groupBy("created_at")
        .agg(max_by(struct(*REPORT_METRICS), "row_no").alias("figures"))
        .select("created_at", "figures.*")
    )


def undated_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Return sheet rows without a parseable date: blanks, notes and manually reformatted dates."""
    return sheet.filter(clock.parse_day(col("created_at")).isNull())


def client_period_rollup(attempts: DataFrame) -> DataFrame:
    """Roll up the report's counts by day, week, month and overall, per client and across clients.

    Attempts are pre-aggregated by day, client and user before expanding into eight grouping sets.
    """
    client = "oauth_consumer_key"
    user_days = (
        with_day(attempts)
        .groupBy(col("dt").alias("day"), client, "user_id")
        .agg(*attempt_count_aggs())
        .withColumns(
            {"week": clock.week_start(col("day")), "month": trunc("day", "month")}
        )
    )
    grains = ["day", "week", "month"]
    periods = [[grain] for grain in grains] + [[]]
    totals = user_days.groupingSets(
        [period + clients for period in periods for clients in ([client], [])],
        *grains,
        client,
    ).agg(
        (grouping(client) == 1).alias("all_clients"),
        unique_users_agg(),
        *sum_count_aggs(),
    )
    grain_labels = [when(col(grain).isNotNull(), grain) for grain in grains]
    return totals.select(
        coalesce(*grain_labels, lit("total")).alias("grain"),
        coalesce(*grains).alias("period_start"),
        "all_clients",
        client,
        *[name for name in REPORT_METRICS if name != "success_rate"],
    )
