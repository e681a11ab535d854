"""Activity queries: weekly seasonality, trends, anomalies and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators import engagement, trends
from attemptlake.operators.calendar import fill_missing_days
from attemptlake.operators.dashboard import daily_activity
from attemptlake.queries.common import CALENDAR_SQL
from attemptlake.sources.tables import read_attempts

_ACTIVE_DAYS_SQL = "(select distinct user_id, created_at::date as active from attempts)"


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU and attempts for every day in the data's date range, zero-filling missing days."""
    return fill_missing_days(daily_activity(read_attempts(spark, data_dir)))


ACTIVITY_CALENDAR_SQL = f"""
select dt, count(distinct user_id) as dau, count(id) as attempt_cnt
from {CALENDAR_SQL} left join attempts on created_at::date = dt group by dt
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average DAU and attempts per weekday, to track Friday and weekend dips."""
    return trends.weekday_profile(read_attempts(spark, data_dir))


WEEKDAY_PROFILE_SQL = f"""
select isodow(dt)::int as iso_weekday, count(*) as day_cnt, avg(dau) as avg_dau,
       avg(attempt_cnt) as avg_attempts
from ({ACTIVITY_CALENDAR_SQL}) group by all
"""


def dau_attempts_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear regression of daily attempts on DAU."""
    return trends.dau_attempts_correlation(read_attempts(spark, data_dir))


DAU_ATTEMPTS_CORRELATION_SQL = """
select count(*) as day_cnt,
       case when min(x) < max(x) and min(y) < max(y) then corr(y, x) end as correlation,
       case when min(x) < max(x) then regr_slope(y, x) end as slope,
       case when min(x) < max(x) then regr_intercept(y, x) end as intercept
from (select count(distinct user_id) as x, count(*) as y from attempts group by created_at::date)
"""


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics with 7-day moving averages and week-over-week ratios."""
    return trends.activity_trend(read_attempts(spark, data_dir))


ACTIVITY_TREND_SQL = f"""
with days as ({ACTIVITY_CALENDAR_SQL})
select today.*,
       (select avg(dau) from days where dt between today.dt - 6 and today.dt) as dau_avg7,
       (select avg(attempt_cnt) from days where dt between today.dt - 6 and today.dt)
           as attempts_avg7,
       today.dau / nullif(week_ago.dau, 0) as dau_week_ratio,
       today.attempt_cnt / nullif(week_ago.attempt_cnt, 0) as attempts_week_ratio
from days today left join days week_ago on week_ago.dt = today.dt - 7
"""


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics with their weekday baseline and flag dips and spikes."""
    return trends.activity_anomalies(read_attempts(spark, data_dir))


ACTIVITY_ANOMALIES_SQL = f"""
with days as ({ACTIVITY_CALENDAR_SQL}),
figures as (
    select dt, 'dau' as metric, dau as observed from days
    union all select dt, 'attempts', attempt_cnt from days)
select today.dt, today.metric, today.observed, median(past.observed) as baseline,
       case when today.observed < baseline / 2 then 'dip'
            when today.observed > baseline * 1.5 then 'spike' else 'normal' end as flag
from figures today join figures past
     on past.metric = today.metric and today.dt - past.dt in (7, 14, 21, 28)
group by today.dt, today.metric, today.observed having count(*) = 4
"""


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by weekday and hour, with peak grader load in submits per minute."""
    return trends.hourly_load_profile(read_attempts(spark, data_dir))


HOURLY_LOAD_PROFILE_SQL = """
with week as (
    select (n // 24 + 1)::int as iso_weekday, (n % 24)::int as hour_of_day from range(168) t(n)),
timed as (
    select *, count(*) filter (attempt_type = 'submit')
              over (partition by date_trunc('minute', created_at)) as minute_submits
    from attempts)
select iso_weekday, hour_of_day, count(id) as attempt_cnt, count(distinct user_id) as user_cnt,
       coalesce(max(minute_submits), 0) as peak_minute_submits
from week left join timed on isodow(created_at) = iso_weekday and hour(created_at) = hour_of_day
group by iso_weekday, hour_of_day
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU/MAU)."""
    return engagement.rolling_active_users(read_attempts(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
select dt, count(distinct user_id) filter (active = dt) as dau,
       count(distinct user_id) filter (active > dt - 7) as wau,
       count(distinct user_id) as mau, dau / nullif(mau, 0) as stickiness
from {CALENDAR_SQL} left join {_ACTIVE_DAYS_SQL} on active between dt - 29 and dt group by dt
"""


def dau_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and newly lapsed students per day."""
    return engagement.dau_composition(read_attempts(spark, data_dir))


DAU_COMPOSITION_SQL = f"""
with so_far as (
    select dt, max(active) as latest, max(active) filter (active < dt) as previous
    from {CALENDAR_SQL} join {_ACTIVE_DAYS_SQL} on active <= dt group by dt, user_id)
select dt, count(*) filter (latest = dt) as dau,
       count(*) filter (latest = dt and previous is null) as new_users,
       count(*) filter (latest = dt and dt - previous <= 7) as continuing_users,
       count(*) filter (latest = dt and dt - previous > 7) as returning_users,
       count(*) filter (latest = dt - 7) as lapsed_users
from so_far group by dt
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each student's first active week."""
    return engagement.retention_cohorts(read_attempts(spark, data_dir))


RETENTION_COHORTS_SQL = """
with visits as (
    select user_id, date_trunc('week', created_at)::date as week,
           min(week) over (partition by user_id) as cohort_week
    from attempts),
cohorts as (
    select cohort_week, count(distinct user_id) as cohort_size,
           unnest(generate_series(0, ((select max(week) from visits) - cohort_week) // 7))::int
               as week_offset
    from visits group by cohort_week)
select cohorts.cohort_week, week_offset, cohort_size, count(distinct user_id) as active_users,
       100 * active_users / cohort_size as retention_pct
from cohorts left join visits
     on visits.cohort_week = cohorts.cohort_week and week = cohorts.cohort_week + 7 * week_offset
group by cohorts.cohort_week, week_offset, cohort_size
"""
