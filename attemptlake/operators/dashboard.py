"""Dashboard card queries. Each reads the stored attempts, optionally filtered by date range.

``sort_rank`` preserves a card's row order when it is written to a table. The windows that compute
it process only one row per day or label.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    countDistinct,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    rank,
    struct,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.functions.ratios import percent
from attemptlake.operators.calendar import ALL_DAYS, DayRange, with_day, filter_by_days
from attemptlake.operators.dedupe import find_candidate_matches
from attemptlake.schema import RUN, SUBMIT

CARDS = [
    "dau",
    "dau_dynamics",
    "attempts_count",
    "attempts_dynamics",
    "dau_vs_attempts",
    "attempt_type_distribution",
    "success_rate",
]
DAILY_METRICS_SCHEMA = (
    "dt date, dau bigint, attempt_cnt bigint, run_cnt bigint, submit_cnt bigint, "
    "correct_cnt bigint, incorrect_cnt bigint"
)


def daily_activity(
    attempts: DataFrame, days: DayRange = ALL_DAYS, *extra_aggs: Column
) -> DataFrame:
    """Compute exact ``dau``, the attempt count and ``extra_aggs`` for each day with attempts."""
    return (
        filter_by_days(attempts, days)
        .groupBy("dt")
        .agg(
            countDistinct("user_id").alias("dau"),
            count("*").alias("attempt_cnt"),
            *extra_aggs,
        )
    )


def dau(attempts: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Count active students per day, sorted by date."""
    return _ranked(daily_activity(attempts, days).select("dt", "dau"), asc("dt"))


def attempts_count(attempts: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Count attempts per day, sorted by date."""
    return _ranked(
        daily_activity(attempts, days).select("dt", "attempt_cnt"), asc("dt")
    )


def dau_vs_attempts(attempts: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Count active students and attempts per day, sorted by ascending ``dau``."""
    return _ranked(daily_activity(attempts, days), asc("dau"))


def attempt_type_distribution(
    attempts: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count runs and submits, sorted by descending count."""
    by_type = filter_by_days(attempts, days).groupBy("attempt_type")
    return _ranked(
        by_type.agg(count("*").alias("attempt_type_cnt")), desc("attempt_type_cnt")
    )


def outcome_distribution(attempts: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Count correct and incorrect attempts of any type, sorted by descending count."""
    counts = (
        filter_by_days(attempts, days)
        .filter(attempt.has_verdict())
        .groupBy(attempt.outcome_label().alias("is_success"))
        .agg(count("*").alias("success_cnt"))
    )
    return _ranked(counts, desc("success_cnt"))


def _ranked(card: DataFrame, order: Column) -> DataFrame:
    ranked = card.withColumn("sort_rank", rank().over(Window.orderBy(order)))
    return ranked.orderBy("sort_rank", card.columns[0])


def category_shares(attempts: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Compute the percentage of attempts by type and of verdicts by outcome."""
    labels = create_map(
        lit("attempt_type"), "attempt_type", lit("outcome"), attempt.outcome_label()
    )
    total = F.sum("cnt").over(Window.partitionBy("dimension"))
    return (
        filter_by_days(attempts, days)
        .groupBy("attempt_type", "is_correct")
        .count()
        .select(explode(labels).alias("dimension", "label"), "count")
        .filter("label is not null")
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("cnt"))
        .withColumn("share_pct", percent(col("cnt"), total))
    )


def build_all_cards(attempts: DataFrame, filters: Mapping[str, DayRange]) -> DataFrame:
    """Build all seven cards for each named date filter in a single scan."""
    return build_cards_from_daily_metrics(
        daily_figures(attempts, DayRange.spanning(filters.values())), filters
    )


def daily_figures(attempts: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Compute the daily metrics used by the cards, matching ``DAILY_METRICS_SCHEMA``."""
    return daily_activity(attempts, days, *_category_count_aggs())


def compute_metric_deltas(
    new_attempts: DataFrame, read_existing: Callable[[list[date]], DataFrame]
) -> DataFrame:
    """Compute the increments to ``daily_figures`` from attempts with previously unseen keys.

    A student adds to a day's ``dau`` only if ``read_existing`` returns no attempt of theirs on that
    day. It is called only for the dates in ``new_attempts``.
    """
    join_keys = ["dt", "user_id"]
    existing_user_days = (
        find_candidate_matches(new_attempts, read_existing, join_keys)
        .distinct()
        .withColumn("known", lit(True))
    )
    user_day_counts = (
        with_day(new_attempts)
        .groupBy(*join_keys)
        .agg(count("*").alias("attempt_cnt"), *_category_count_aggs())
    )
    sums = [
        F.sum(name).alias(name)
        for name in user_day_counts.columns
        if name not in join_keys
    ]
    dau_delta = count_if(col("known").isNull()).alias("dau")
    return (
        user_day_counts.join(existing_user_days, join_keys, "left")
        .groupBy("dt")
        .agg(dau_delta, *sums)
    )


def apply_metric_deltas(metrics: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to ``metrics``, summing each metric column by day."""
    sums = [F.sum(name).alias(name) for name in metrics.columns if name != "dt"]
    return metrics.union(deltas.select(*metrics.columns)).groupBy("dt").agg(*sums)


def _category_count_aggs() -> list[Column]:
    return [
        count_if(attempt.is_run()).alias("run_cnt"),
        count_if(attempt.is_submit()).alias("submit_cnt"),
        count_if("is_correct").alias("correct_cnt"),
        count_if(~col("is_correct")).alias("incorrect_cnt"),
    ]


def build_cards_from_daily_metrics(
    daily: DataFrame, filters: Mapping[str, DayRange]
) -> DataFrame:
    """Build all seven cards for each named date filter from the output of ``daily_figures``."""
    day = clock.format_day(col("dt"))
    card_specs = [
        ("dau", day, "dau"),
        ("dau_dynamics", day, "dau"),
        ("attempts_count", day, "attempt_cnt"),
        ("attempts_dynamics", day, "attempt_cnt"),
        ("dau_vs_attempts", day, "dau"),
        ("attempt_type_distribution", lit(RUN), "run_cnt"),
        ("attempt_type_distribution", lit(SUBMIT), "submit_cnt"),
        ("success_rate", lit(attempt.CORRECT_LABEL), "correct_cnt"),
        ("success_rate", lit(attempt.INCORRECT_LABEL), "incorrect_cnt"),
    ]
    card_structs = [
        struct(
            lit(card).alias("card"), label.alias("label"), col(count_col).alias("cnt")
        )
        for card, label, count_col in card_specs
    ]
    matching_filters = [
        when(days.holds_day(col("dt")), name) for name, days in filters.items()
    ]
    sort_key = expr("""case when card = 'dau_vs_attempts' then cnt
                when card in ('attempt_type_distribution', 'success_rate') then -cnt
                else unix_date(dt) end""")
    card_window = Window.partitionBy("date_filter", "card").orderBy(sort_key)
    return (
        daily.withColumn(
            "date_filter", explode(array_compact(array(*matching_filters)))
        )
        .select("date_filter", "dt", "attempt_cnt", inline(array(*card_structs)))
        .filter("cnt > 0")
        .groupBy("date_filter", "card", "label")
        .agg(
            F.sum("cnt").alias("cnt"),
            expr("sum(attempt_cnt) filter (where card = 'dau_vs_attempts')").alias(
                "second_cnt"
            ),
            F.min("dt").alias("dt"),
        )
        .withColumn("sort_rank", rank().over(card_window))
        .drop("dt")
    )
