"""Dashboard card queries and their underlying views of the attempts table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from attemptlake.functions import attempt, clock
from attemptlake.operators import dashboard
from attemptlake.operators.calendar import ALL_DAYS, DayRange, with_day, filter_by_days
from attemptlake.plans import reporting
from attemptlake.queries.common import DASHBOARD_DAYS, RUN_DATE, create_empty_lake
from attemptlake.sources.tables import read_attempts

_OUTCOME_SQL = "case is_correct when true then 'Успешно' when false then 'Неверно' end"
_IN_RANGE_SQL = (
    f"created_at::date between '{DASHBOARD_DAYS.first}' and '{DASHBOARD_DAYS.last}'"
)


def dau(spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS) -> DataFrame:
    """Count active students per day, for the metric card and its trend chart."""
    return dashboard.dau(read_attempts(spark, data_dir), days)


DAU_SQL = """
select created_at::date as dt, count(distinct user_id) as dau,
       row_number() over (order by dt)::int as sort_rank
from attempts group by dt
"""


def attempts_count(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count attempts per day, for the metric card and its trend chart."""
    return dashboard.attempts_count(read_attempts(spark, data_dir), days)


ATTEMPTS_COUNT_SQL = """
select created_at::date as dt, count(*) as attempt_cnt,
       row_number() over (order by dt)::int as sort_rank
from attempts group by dt
"""


def dau_vs_attempts(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return DAU and attempt counts per day, for the scatter chart."""
    return dashboard.dau_vs_attempts(read_attempts(spark, data_dir), days)


DAU_VS_ATTEMPTS_SQL = """
select created_at::date as dt, count(distinct user_id) as dau, count(*) as attempt_cnt,
       rank() over (order by dau)::int as sort_rank
from attempts group by dt
"""


def attempt_type_distribution(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count trial runs and submits, ranked by descending count."""
    return dashboard.attempt_type_distribution(read_attempts(spark, data_dir), days)


ATTEMPT_TYPE_DISTRIBUTION_SQL = """
select attempt_type, count(*) as attempt_type_cnt,
       rank() over (order by count(*) desc)::int as sort_rank
from attempts group by attempt_type
"""


def outcome_distribution(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count correct and incorrect attempts, ranked by descending count."""
    return dashboard.outcome_distribution(read_attempts(spark, data_dir), days)


OUTCOME_DISTRIBUTION_SQL = f"""
select {_OUTCOME_SQL} as is_success, count(*) as success_cnt,
       rank() over (order by count(*) desc)::int as sort_rank
from attempts where is_correct is not null group by is_correct
"""


def category_shares(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the percentage breakdown of attempts by outcome and by attempt type."""
    return dashboard.category_shares(read_attempts(spark, data_dir), days)


CATEGORY_SHARES_SQL = f"""
select dimension, label, count(*) as cnt,
       100 * count(*) / sum(count(*)) over (partition by dimension) as share_pct
from (select 'attempt_type' as dimension, attempt_type as label from attempts
      union all select 'outcome', {_OUTCOME_SQL} from attempts where is_correct is not null)
group by dimension, label
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, days: DayRange = DASHBOARD_DAYS
) -> DataFrame:
    """Publish all seven cards, unfiltered and filtered to ``days``, and return the cards table."""
    lake = create_empty_lake(spark)
    filters = {"all": ALL_DAYS, "range": days}
    reporting.refresh_dashboard(read_attempts(spark, data_dir), filters, lake)
    return lake.cards.read()


DASHBOARD_CARDS_SQL = f"""
with shown as (
    select 'all' as date_filter, * from attempts
    union all select 'range', * from attempts where {_IN_RANGE_SQL}),
days as (
    select date_filter, strftime(created_at, '%Y-%m-%d') as label,
           count(distinct user_id) as users, count(*) as tries, epoch_us(min(created_at)) as began
    from shown group by all),
cards as (
    select date_filter, unnest(['dau', 'dau_dynamics']) as card, label, users as cnt,
           null::bigint as second_cnt, began as place from days
    union all select date_filter, unnest(['attempts_count', 'attempts_dynamics']), label, tries,
           null, began from days
    union all select date_filter, 'dau_vs_attempts', label, users, tries, users from days
    union all select date_filter, 'attempt_type_distribution', attempt_type, count(*), null,
           -count(*) from shown group by date_filter, attempt_type
    union all select date_filter, 'success_rate', {_OUTCOME_SQL}, count(*), null, -count(*)
           from shown where is_correct is not null group by date_filter, is_correct)
select * exclude (place),
       rank() over (partition by date_filter, card order by place)::int as sort_rank
from cards
"""


def scan_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored attempts with a ``dt`` date column."""
    return with_day(read_attempts(spark, data_dir))


def attempts_in_range(
    spark: SparkSession, data_dir: str, days: DayRange = DASHBOARD_DAYS
) -> DataFrame:
    """Return the attempts that match the dashboard's date filter."""
    return filter_by_days(read_attempts(spark, data_dir), days)


ATTEMPTS_IN_RANGE_SQL = (
    f"select *, created_at::date as dt from attempts where {_IN_RANGE_SQL}"
)


def previous_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the attempts from the day before ``run_date``, which is the day that run processes."""
    return attempts_in_range(spark, data_dir, DayRange.day_before(run_date))


PREVIOUS_DAY_SQL = (
    f"select *, created_at::date dt from attempts where dt = date '{RUN_DATE}' - 1"
)


def graded_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts with a non-null ``is_correct``, regardless of attempt type."""
    return read_attempts(spark, data_dir).filter(attempt.has_verdict())


GRADED_ATTEMPTS_SQL = "select * from attempts where is_correct is not null"


def attempt_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's date, time and outcome in the report, API and dashboard formats."""
    return scan_attempts(spark, data_dir).select(
        "id",
        "dt",
        clock.format_day(col("dt")).alias("day_text"),
        clock.format_api_time(col("created_at")).alias("time_text"),
        attempt.outcome_label().alias("is_success"),
    )


ATTEMPT_LABELS_SQL = f"""
select id, created_at::date as dt, strftime(created_at, '%Y-%m-%d') as day_text,
       strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') as time_text, {_OUTCOME_SQL} as is_success
from attempts
"""
