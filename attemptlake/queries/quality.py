"""Data quality queries for duplicates, late arrivals, missing days and inconsistent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators import quality, trends
from attemptlake.queries.common import KEY_SQL
from attemptlake.sources.tables import read_attempts, read_staged


def report_dashboard_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report metrics, which include duplicates, with deduplicated dashboard metrics."""
    return quality.report_dashboard_gap(read_staged(spark, data_dir))


REPORT_DASHBOARD_GAP_SQL = f"""
select created_at::date as dt, count(*) as report_attempts,
       count(*) filter (is_first) as dashboard_attempts,
       count(*) filter (not is_first) as repeat_cnt,
       coalesce(100 * count(*) filter (is_correct)
                / nullif(count(*) filter (attempt_type = 'submit'), 0), 0) as report_pct,
       100 * count(*) filter (is_first and is_correct)
           / nullif(count(is_correct) filter (is_first), 0) as dashboard_pct
from (select *, src_pos = min(src_pos) over (partition by {KEY_SQL}) as is_first
      from staged_attempts)
group by dt
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving attempts and the students missed by each daily 07:00 run."""
    return quality.late_arrival_profile(read_staged(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
with arrivals as (
    select {KEY_SQL}, min(received_at) as arrived_at,
           arrived_at >= created_at::date + interval 31 hours as is_late
    from staged_attempts group by {KEY_SQL})
select created_at::date as dt, count(*) as attempt_cnt, count(*) filter (is_late) as late_cnt,
       count(distinct user_id) - count(distinct user_id) filter (not is_late) as missed_users,
       count(*) filter (arrived_at < created_at) as early_cnt,
       max(epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 as max_delay_seconds
from arrivals group by dt
"""


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no stored attempts, which are candidates for a backfill."""
    return trends.missing_day_gaps(read_attempts(spark, data_dir))


MISSING_DAY_GAPS_SQL = """
with days as (
    select 'all' as scope, null::varchar as oauth_consumer_key, created_at::date as dt,
           count(*) as attempts
    from attempts group by dt
    union all
    select 'client', oauth_consumer_key, created_at::date as dt, count(*)
    from attempts where oauth_consumer_key is not null group by oauth_consumer_key, dt)
select scope, oauth_consumer_key, dt + 1 as gap_start, lead(dt) over series - 1 as gap_end,
       lead(dt) over series - dt - 1 as day_cnt, attempts as attempts_before,
       lead(attempts) over series as attempts_after
from days window series as (partition by scope, oauth_consumer_key order by dt)
qualify day_cnt > 0
"""


def audit_stored_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with inconsistent or missing values per day."""
    return quality.audit_stored_attempts(read_attempts(spark, data_dir))


STORED_ATTEMPTS_AUDIT_SQL = """
select created_at::date as dt, count(*) as attempt_cnt,
       count(is_correct) filter (attempt_type = 'run') as graded_run_cnt,
       count(*) filter (attempt_type = 'submit' and is_correct is null) as ungraded_submit_cnt,
       count(*) filter (replace(user_id, ' ', '') = '') as blank_user_cnt,
       count(*) - count(nullif(oauth_consumer_key, '')) as no_client_cnt,
       count(*) - count(nullif(lis_result_sourcedid, '')) as no_block_cnt,
       count(is_correct) filter (attempt_type = 'submit'
                                 and coalesce(lis_outcome_service_url, '') = '')
           as undeliverable_cnt
from attempts group by dt
"""
