"""Compute daily report metrics and write them to the report sheet and table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators import report
from attemptlake.operators.calendar import DayRange
from attemptlake.plans import reporting
from attemptlake.queries.common import REPORT_DAYS, create_empty_lake
from attemptlake.sinks.sheet import DISPLAY_HEADERS, with_display_headers
from attemptlake.sources.tables import read_attempts, read_sheet, read_staged

REPORT_METRICS_SQL = """
    count(user_id) as total_attempts,
    count(distinct user_id) as unique_users,
    count(*) filter (is_correct) as successful_attempts,
    coalesce(round_even(count(*) filter (is_correct) * 100
                        / nullif(count(*) filter (attempt_type = 'submit'), 0) * 100, 0) / 100, 0)
        as success_rate,
    count(*) filter (attempt_type = 'run') as run_cnt,
    count(*) filter (attempt_type = 'submit') as submit_cnt
"""


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report over all staged rows as one batch, zero-filling empty days."""
    return report.daily_stats(read_staged(spark, data_dir)).orderBy("created_at")


DAILY_STATS_SQL = f"""
with rows as (select * exclude (created_at), created_at::date as dt from staged_attempts),
calendar as (select unnest(generate_series(min(dt), max(dt), interval 1 day))::date dt from rows)
select strftime(dt, '%Y-%m-%d') as created_at, {REPORT_METRICS_SQL}
from calendar left join rows using (dt) group by dt
"""


def displayed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report with the sheet's display headers."""
    return with_display_headers(daily_stats(spark, data_dir))


_HEADERS_SQL = ", ".join(
    f'{name} as "{header}"' for name, header in DISPLAY_HEADERS.items()
)
DISPLAYED_REPORT_SQL = f"select {_HEADERS_SQL} from ({DAILY_STATS_SQL})"


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and counts by attempt type for each non-empty day in one aggregation."""
    return report.daily_counts(read_staged(spark, data_dir))


_NONEMPTY_DAY_METRICS_SQL = f"(select created_at::date dt, {REPORT_METRICS_SQL} from staged_attempts group by dt)"
DAILY_COUNTS_SQL = f"""
select dt, unique_users, total_attempts, successful_attempts, run_cnt, submit_cnt
from {_NONEMPTY_DAY_METRICS_SQL}
"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, distinct students and successful attempts for each non-empty day."""
    counts = daily_counts(spark, data_dir)
    return counts.select("dt", "total_attempts", "unique_users", "successful_attempts")


DAILY_TOTALS_SQL = f"""
select dt, total_attempts, unique_users, successful_attempts from {_NONEMPTY_DAY_METRICS_SQL}
"""


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and submits for each non-empty day."""
    return daily_counts(spark, data_dir).select("dt", "run_cnt", "submit_cnt")


DAILY_TYPE_COUNTS_SQL = (
    f"select dt, run_cnt, submit_cnt from {_NONEMPTY_DAY_METRICS_SQL}"
)


def daily_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute successful attempts per 100 submits for each non-empty day, with report rounding."""
    return report.with_success_rate(daily_counts(spark, data_dir)).select(
        "dt", "success_rate"
    )


DAILY_SUCCESS_RATE_SQL = f"select dt, success_rate from {_NONEMPTY_DAY_METRICS_SQL}"


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts and days covered by each batch's report."""
    return report.report_totals(read_staged(spark, data_dir))


REPORT_TOTALS_SQL = """
select batch_date, min(created_at)::date as first_day, max(created_at)::date as last_day,
       count(*) as total_attempts, last_day - first_day + 1 as day_cnt,
       day_cnt - count(distinct created_at::date) as empty_day_cnt
from staged_attempts group by batch_date
"""


def append_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's report to a copy of the sheet, export it to CSV, and return it."""
    lake = create_empty_lake(spark)
    lake.sheet.seed(read_sheet(spark, data_dir))
    reporting.append_reports(read_staged(spark, data_dir), lake)
    lake.sheet.export_csv(lake.path("report_csv"))
    return lake.sheet.read()


APPENDED_SHEET_SQL = f"""
with rows as (select * exclude (created_at), created_at::date as dt from staged_attempts),
calendar as (
    select batch_date, unnest(generate_series(min(dt), max(dt), interval 1 day))::date as dt
    from rows group by batch_date)
select * from report_sheet
union all
select (select coalesce(max(row_no), 1) from report_sheet)
       + row_number() over (order by batch_date, dt),
       strftime(dt, '%Y-%m-%d'), {REPORT_METRICS_SQL}
from calendar left join rows using (batch_date, dt) group by batch_date, dt
"""


def upsert_daily_report(
    spark: SparkSession, data_dir: str, days: DayRange = REPORT_DAYS
) -> DataFrame:
    """Import the sheet into a table with one row per day, upsert ``days``, and return the table."""
    lake = create_empty_lake(spark)
    reporting.adopt_sheet(read_sheet(spark, data_dir), lake)
    reporting.upsert_report(read_staged(spark, data_dir), days, lake)
    return lake.daily_report.read()


UPSERTED_REPORT_SQL = f"""
with kept as (
    select * exclude (row_no) from report_sheet
    where strftime(try_cast(created_at as date), '%Y-%m-%d') = created_at
    qualify row_no = max(row_no) over (partition by created_at)),
fresh as (
    select * from ({DAILY_STATS_SQL})
    where created_at between '{REPORT_DAYS.first}' and '{REPORT_DAYS.last}')
select *, 'kept' as action from kept anti join fresh using (created_at)
union all select *, 'added' from fresh anti join kept using (created_at)
union all select *, 'replaced' from fresh semi join kept using (created_at)
"""


def client_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report counts by day, week, month and all time, per client and across clients."""
    return report.client_period_rollup(read_attempts(spark, data_dir))


CLIENT_PERIOD_ROLLUP_SQL = f"""
with periods as (
    select 'day' as grain, created_at::date as period_start, * from attempts
    union all select 'week', date_trunc('week', created_at)::date, * from attempts
    union all select 'month', date_trunc('month', created_at)::date, * from attempts
    union all select 'total', null, * from attempts)
select * exclude (success_rate) from (
    select grain, period_start, false as all_clients, oauth_consumer_key, {REPORT_METRICS_SQL}
    from periods group by grain, period_start, oauth_consumer_key
    union all
    select grain, period_start, true, null, {REPORT_METRICS_SQL}
    from periods group by grain, period_start)
"""
