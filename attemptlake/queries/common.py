"""Shared query utilities: default dates, lake setup and SQL fragments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators.calendar import DayRange
from attemptlake.schema import ATTEMPT_COLUMNS, ATTEMPT_KEY
from attemptlake.sinks.lake import Lake
from attemptlake.sources.tables import read_attempts
from attemptlake.workspace import new_workspace_path

RUN_DATE = date(2025, 12, 1)
OUTAGE_DAY = date(2025, 12, 2)
EXTRACT_DAYS = DayRange(date(2025, 12, 1), date(2025, 12, 7))
REPORT_DAYS = DayRange(date(2025, 11, 28), date(2025, 12, 14))
DASHBOARD_DAYS = DayRange(date(2025, 10, 1), date(2025, 10, 31))
# Models are trained on data before this date and evaluated on data from this date onward.
MODEL_CUTOFF = date(2025, 11, 17)

KEY_SQL = ", ".join(ATTEMPT_KEY)
ATTEMPT_SQL = ", ".join(ATTEMPT_COLUMNS)

BLOCK_ATTEMPTS_SQL = """(
    select *, lis_result_sourcedid as block_id,
           attempt_type = 'submit' and is_correct is not null as is_grade,
           attempt_type = 'submit' and is_correct is true as is_solution
    from attempts where lis_result_sourcedid <> ''
)"""

CALENDAR_SQL = """(
    select unnest(generate_series(min(created_at)::date, max(created_at)::date, interval 1 day))
           ::date as dt
    from attempts
)"""

DEDUPED_ATTEMPTS_SQL = f"""(
    select * from staged_attempts
    qualify row_number() over (partition by {KEY_SQL} order by src_pos) = 1
)"""


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake for a job's output tables."""
    return Lake(spark, new_workspace_path(spark, "lake"))


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake whose attempts table is seeded with a copy of the stored history."""
    lake = create_empty_lake(spark)
    lake.attempts.seed(read_attempts(spark, data_dir))
    return lake


def read_appended_attempts(lake: Lake) -> DataFrame:
    """Read the attempts appended since ``create_lake_with_history`` seeded the lake."""
    return lake.attempts.read_commits(lake.attempts.commits()[1:]).select(
        *ATTEMPT_COLUMNS
    )
