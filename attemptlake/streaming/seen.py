"""Persistent state for deduplicating a stream, no matter how late duplicates arrive.

Attempt keys must never be expired by a watermark, so Spark's state store would grow without bound.
They are stored in a table partitioned by day instead, and each micro-batch reads only the
partitions it needs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators.calendar import DayRange, with_day
from attemptlake.operators.dedupe import new_attempts, find_candidate_matches
from attemptlake.sinks.tables import CommitTable

_KEY_SCHEMA = "dt date, src_pos bigint, user_id string, attempt_type string, created_at timestamp_ntz"
_GRADE_SCHEMA = "lis_result_sourcedid string, is_correct boolean"


class SeenAttempts(CommitTable):
    """Stores the first row per attempt key, including its block and grade if ``with_grades``."""

    def __init__(self, spark: SparkSession, path: str, with_grades: bool = False):
        super().__init__(
            spark,
            path,
            f"{_KEY_SCHEMA}, {_GRADE_SCHEMA}" if with_grades else _KEY_SCHEMA,
            partition="dt",
        )

    def add(self, batch_df: DataFrame, commit: int) -> DataFrame:
        """Store and return a micro-batch's previously unseen attempts. Idempotent per commit."""
        if commit not in self.commits():
            existing_df = (
                find_candidate_matches(batch_df, self.read)
                if self.commits()
                else self.read()
            )
            incoming_df = batch_df.select(
                *[name for name in self.columns if name != "dt"]
            )
            self.write(with_day(new_attempts(incoming_df, existing_df)), commit)
        return self.read_commit(commit)

    def since(self, commit: int, margin: int = 0) -> DayRange:
        """Return the date range starting ``margin`` days before a commit's earliest new attempt."""
        return DayRange(first=min(self.days_of(commit, margin), default=date.max))

    def days_of(self, commit: int, margin: int = 0) -> list[date]:
        """Return the dates of a commit's new attempts, plus ``margin`` days either side of each."""
        ordinals = {
            date.fromisoformat(day).toordinal() + offset
            for day in self.partitions(commit)
            for offset in range(-margin, margin + 1)
        }
        return [
            date.fromordinal(n)
            for n in sorted(ordinals)
            if 1 <= n <= date.max.toordinal()
        ]
