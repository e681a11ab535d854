"""Run each streaming job by replaying a full table in batches, with a restart midway."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from attemptlake.functions import clock
from attemptlake.operators.parsing import ensure_min_parallelism
from attemptlake.queries.common import (
    DEDUPED_ATTEMPTS_SQL,
    KEY_SQL,
    read_appended_attempts,
    create_lake_with_history,
)
from attemptlake.queries.report import REPORT_METRICS_SQL
from attemptlake.queries.students import STUDY_SESSIONS_SQL
from attemptlake.sources.tables import (
    read_attempts,
    read_raw,
    read_responses,
    read_staged,
)
from attemptlake.streaming import metrics, students
from attemptlake.streaming.ingest import IngestJob
from attemptlake.streaming.job import StreamJob
from attemptlake.streaming.replay import replay
from attemptlake.workspace import new_workspace_path

_DEDUPED_BLOCK_ATTEMPTS_SQL = f"""(
    select *, lis_result_sourcedid as block_id from {DEDUPED_ATTEMPTS_SQL} where block_id <> ''
)"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into a copy of the attempts table and return the appended rows."""
    lake = create_lake_with_history(spark, data_dir)
    job_factory = partial(IngestJob, attempts=lake.attempts)
    replay(
        read_responses(spark, data_dir),
        col("response_id"),
        job_factory,
        lake.path("stream"),
    )
    return read_appended_attempts(lake)


def stream_refresh_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update DAU and daily attempt counts as attempts arrive, including late arrivals."""
    job_factory = partial(
        metrics.DailyMetricsJob, history=read_attempts(spark, data_dir)
    )
    return _run_stream_replay(job_factory, read_staged(spark, data_dir), col("src_pos"))


REFRESHED_METRICS_SQL = f"""
select created_at::date as dt, count(distinct user_id) as dau, count(*) as attempt_cnt
from (select {KEY_SQL} from attempts
      union select {KEY_SQL} from staged_attempts where length(user_id) <= 32)
group by dt
"""


def stream_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's report once, at 07:00 the next day, dropping any later arrivals."""
    arrival_position = clock.slot(col("received_at"), clock.MICROSECOND)
    return _run_stream_replay(
        metrics.DailyReportJob, read_staged(spark, data_dir), arrival_position
    )


CLOSED_DAYS_SQL = f"""
select created_at::date as dt, {REPORT_METRICS_SQL}
from (select *, created_at::date + interval 31 hours as cutoff from staged_attempts)
where received_at < cutoff and cutoff <= (select max(received_at) from staged_attempts)
group by dt
"""


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw feed in hourly windows and alert on spikes in any rejection reason."""
    return _run_stream_replay(
        metrics.RejectMonitorJob,
        ensure_min_parallelism(read_raw(spark, data_dir)),
        col("src_pos"),
    )


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active students and attempts in one-hour windows that slide every 15 minutes."""
    return _run_stream_replay(
        metrics.ActiveUsersJob, read_staged(spark, data_dir), col("src_pos")
    )


SLIDING_HOURS_SQL = f"""
select window_start, count(distinct user_id) as active_users,
       count(distinct ({KEY_SQL})) as attempt_cnt
from (select *, time_bucket(interval 15 minutes, created_at)
                - to_minutes(unnest([0, 15, 30, 45])) as window_start
      from staged_attempts where received_at < created_at + interval 7 hours)
group by window_start
"""


def stream_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize attempts as they arrive, allowing late arrivals to extend or merge sessions."""
    return _run_stream_replay(
        students.StudySessionsJob, read_staged(spark, data_dir), col("src_pos")
    )


DELIVERED_SESSIONS_SQL = f"""
with attempts as {DEDUPED_ATTEMPTS_SQL}
select * exclude (correct_cnt, block_cnt) from ({STUDY_SESSIONS_SQL})
"""


def stream_struggle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert tutors as soon as a student fails the same block three times in a row."""
    return _run_stream_replay(
        students.StruggleAlertsJob, read_staged(spark, data_dir), col("src_pos")
    )


STRUGGLE_ALERTS_SQL = f"""
with submits as (
    select *, count(*) filter (is_correct)
              over (partition by user_id, block_id order by src_pos) as resets
    from {_DEDUPED_BLOCK_ATTEMPTS_SQL} where attempt_type = 'submit' and is_correct is not null)
select src_pos, user_id, block_id, first(created_at) over streak as first_failed_at,
       created_at as failed_at
from submits where not is_correct
window streak as (partition by user_id, block_id, resets order by src_pos)
qualify row_number() over streak = 3
"""


def stream_untested_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect submits in the stream that have no recent preceding run."""
    return _run_stream_replay(
        students.UntestedSubmitsJob, read_staged(spark, data_dir), col("src_pos")
    )


UNTESTED_SUBMITS_SQL = f"""
with arrived as {_DEDUPED_BLOCK_ATTEMPTS_SQL}
select src_pos, user_id, block_id, created_at, is_correct
from arrived submit
where attempt_type = 'submit' and not exists (
    select 1 from arrived run
    where run.attempt_type = 'run' and run.user_id = submit.user_id
      and run.block_id = submit.block_id
      and run.created_at between submit.created_at - interval 10 minutes and submit.created_at)
"""


def _run_stream_replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    df: DataFrame,
    position: Column,
) -> DataFrame:
    return replay(
        df, position, job_factory, new_workspace_path(df.sparkSession, "stream")
    ).result()
