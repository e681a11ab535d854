"""Block-level analytics queries for course authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators import blocks
from attemptlake.queries.common import BLOCK_ATTEMPTS_SQL
from attemptlake.sources.tables import read_attempts


def block_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each block's difficulty by its success rate; 40 to 50% counts as balanced."""
    return blocks.block_difficulty(read_attempts(spark, data_dir))


BLOCK_DIFFICULTY_SQL = f"""
select block_id, count(*) as attempt_cnt, count(distinct user_id) as user_cnt,
       count(is_correct) as graded_cnt, count(*) filter (is_correct) as correct_cnt,
       100 * correct_cnt / nullif(graded_cnt, 0) as correct_pct,
       case when correct_pct < 40 then 'hard' when correct_pct <= 50 then 'balanced'
            when correct_pct > 50 then 'easy' end as band
from {BLOCK_ATTEMPTS_SQL} group by block_id
"""


def trial_run_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and success rates of submits with and without a preceding trial run."""
    return blocks.trial_run_effect(read_attempts(spark, data_dir))


TRIAL_RUN_EFFECT_SQL = f"""
with steps as (
    select *, lag(attempt_type, 1, 'none') over (
        partition by user_id, block_id order by created_at, attempt_type) = 'run' as tested
    from {BLOCK_ATTEMPTS_SQL})
select block_id, count(*) filter (tested) as tested_cnt,
       count(*) filter (not tested) as untested_cnt,
       avg(100 * is_correct::int) filter (tested) as tested_correct_pct,
       avg(100 * is_correct::int) filter (not tested) as untested_correct_pct
from steps where is_grade group by block_id
"""


def top_failed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten blocks by number of students with only incorrect submits."""
    return blocks.top_failed_blocks(read_attempts(spark, data_dir))


TOP_FAILED_BLOCKS_SQL = f"""
with weeks as (
    select date_trunc('week', created_at)::date as week_start, block_id,
           count(distinct user_id) - count(distinct user_id) filter (is_correct) as stuck_users,
           count(distinct user_id) as user_cnt
    from {BLOCK_ATTEMPTS_SQL} where is_grade group by week_start, block_id)
select week_start,
       row_number() over (partition by week_start order by stuck_users desc, block_id)::int
           as sort_rank,
       block_id, stuck_users, user_cnt
from weeks where stuck_users > 0 qualify sort_rank <= 10
"""


def block_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who dropped off at each block, and how many left it unsolved."""
    return blocks.block_dropoff(read_attempts(spark, data_dir))


BLOCK_DROPOFF_SQL = f"""
with steps as (
    select *, bool_or(is_solution) over (partition by user_id, block_id) as solved,
           row_number() over (partition by user_id order by created_at desc, attempt_type desc) = 1
           and max(created_at::date) over () - created_at::date >= 14 as is_exit
    from {BLOCK_ATTEMPTS_SQL})
select block_id, count(distinct user_id) as user_cnt, count(*) filter (is_exit) as left_cnt,
       count(*) filter (is_exit and not solved) as left_unsolved_cnt
from steps group by block_id
"""


def block_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of student transitions between blocks."""
    return blocks.block_transitions(read_attempts(spark, data_dir))


BLOCK_TRANSITIONS_SQL = f"""
with steps as (
    select user_id, block_id as from_block,
           lead(block_id) over (partition by user_id order by created_at, attempt_type) as to_block
    from {BLOCK_ATTEMPTS_SQL})
select from_block, to_block, count(*) as move_cnt, count(distinct user_id) as user_cnt,
       count(*) / sum(count(*)) over (partition by from_block) as share
from steps where from_block <> to_block group by from_block, to_block
"""
