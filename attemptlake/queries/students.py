"""Student-level and group-level analytics queries for tutors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators import co_solving, sessions, students
from attemptlake.queries.common import BLOCK_ATTEMPTS_SQL
from attemptlake.sources.tables import read_attempts


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, blocks tried and solved, active days and longest streak per student."""
    return students.student_progress(read_attempts(spark, data_dir))


STUDENT_PROGRESS_SQL = """
with steps as (
    select *, created_at::date as dt, nullif(lis_result_sourcedid, '') as block_id,
           attempt_type = 'submit' and is_correct as is_solution,
           dt - dense_rank() over (partition by user_id order by dt)::int as streak
    from attempts),
streaks as (select *, count(distinct dt) over (partition by user_id, streak) as days from steps)
select user_id, count(*) filter (attempt_type = 'run') as run_cnt,
       count(*) filter (attempt_type = 'submit') as submit_cnt,
       count(*) filter (is_solution) as correct_cnt, count(distinct block_id) as blocks_tried,
       count(distinct block_id) filter (is_solution) as blocks_solved,
       count(distinct dt) as active_days, max(days) as longest_streak,
       min(created_at) as first_at, max(created_at) as last_at
from streaks group by user_id
"""


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each student's attempts, splitting on inactivity gaps of more than 30 minutes."""
    return sessions.study_sessions(read_attempts(spark, data_dir))


STUDY_SESSIONS_SQL = """
with steps as (
    select *, created_at - lag(created_at) over (partition by user_id order by created_at) as pause
    from attempts),
numbered as (
    select *, count(*) filter (pause > interval 30 minutes)
              over (partition by user_id order by created_at) as session_no
    from steps)
select user_id, min(created_at) as session_start, max(created_at) as session_end,
       count(*) as attempt_cnt, count(*) filter (attempt_type = 'submit') as submit_cnt,
       count(*) filter (attempt_type = 'submit' and is_correct) as correct_cnt,
       count(distinct nullif(lis_result_sourcedid, '')) as block_cnt
from numbered group by user_id, session_no
"""


def attempts_to_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runs, submits and time each student takes to solve each block."""
    return students.attempts_to_solve(read_attempts(spark, data_dir))


ATTEMPTS_TO_SOLVE_SQL = f"""
with steps as (
    select *, min(created_at) filter (is_solution) over (partition by user_id, block_id) solved_at
    from {BLOCK_ATTEMPTS_SQL})
select user_id, block_id, min(created_at) as first_at, solved_at,
       count(*) filter (attempt_type = 'run') as run_cnt,
       count(*) filter (attempt_type = 'submit') as submit_cnt,
       (epoch_us(solved_at) - epoch_us(first_at)) / 1e6 as seconds_to_solve
from steps where solved_at is null or created_at <= solved_at group by user_id, block_id, solved_at
"""


def submit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least ten submits within a minute, a sign of guessing or scripting."""
    return students.submit_bursts(read_attempts(spark, data_dir))


SUBMIT_BURSTS_SQL = """
with windows as (
    select user_id, created_at, count(*) over (
        partition by user_id order by epoch_us(created_at) range 59999999 preceding) as size
    from attempts where attempt_type = 'submit')
select user_id, count(*) as submit_cnt, count(*) filter (size >= 10) as burst_submit_cnt,
       max(size) as peak_cnt, first(created_at order by size desc, created_at) as peak_at
from windows group by user_id having peak_cnt >= 10
"""


def co_solving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students who solved at least four blocks within a minute of each other."""
    return co_solving.co_solving_pairs(read_attempts(spark, data_dir))


CO_SOLVING_PAIRS_SQL = f"""
with solutions as (
    select user_id, block_id, epoch_us(min(created_at)) as solved_at,
           count(*) over (partition by user_id) as solved_cnt
    from {BLOCK_ATTEMPTS_SQL} where is_solution group by user_id, block_id)
select a.user_id as user_a, b.user_id as user_b, count(*) as together_cnt,
       count(*) filter (a.solved_at < b.solved_at) as a_first_cnt,
       a.solved_cnt as solved_a, b.solved_cnt as solved_b
from solutions a join solutions b
     on a.block_id = b.block_id and a.user_id < b.user_id
     and abs(a.solved_at - b.solved_at) <= 60000000
group by all having together_cnt >= 4
"""


def co_solving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into the connected components of the co-solving graph."""
    return co_solving.co_solving_groups(co_solving_pairs(spark, data_dir))


CO_SOLVING_GROUPS_SQL = f"""
with recursive pairs as ({CO_SOLVING_PAIRS_SQL}),
links as (select user_a as user_id, user_b as other from pairs
          union all select user_b, user_a from pairs),
reached as (
    select user_id, user_id as member from links
    union select reached.user_id, other from reached join links on links.user_id = member)
select user_id, min(member) as group_id, count(*) as group_size,
       (select count(*) from links where links.user_id = reached.user_id) as link_cnt
from reached group by user_id
"""
