"""Per-student streaming jobs: sessionization, failure streak alerts and untested submits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    expr,
    posexplode,
    row_number,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.operators.blocks import graded_block_submits, attempts_with_block
from attemptlake.operators.ordered import (
    quantile_boundaries,
    slice_by_boundaries,
    with_lags,
)
from attemptlake.operators.sessions import SESSION_GAP, session_changes
from attemptlake.parallel import side_by_side
from attemptlake.streaming.job import StreamJob
from attemptlake.streaming.seen import SeenAttempts

_USER_BLOCK_KEY = ["user_id", "block_id"]

# Each micro-batch is split by arrival order into this many slices per core, up to _MAX_SLICES.
_SLICES_PER_CORE = 4
_MAX_SLICES = 512

_STREAK_BUCKETS = 16


class StudySessionsJob(StreamJob):
    """Maintains a table of study sessions. A late attempt may extend a session or merge two."""

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.seen = SeenAttempts(spark, f"{self.folder}/seen")
        schema_ddl = (
            "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "attempt_cnt bigint, submit_cnt bigint"
        )
        self.sessions = self._keyed_table(
            "sessions", schema_ddl, "user_id", "session_start"
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        new_df = self.seen.add(batch_df, commit)
        is_in_lookback = self.seen.since(commit, self.gap.days + 1).holds_time(
            col("session_end")
        )
        existing_df = self.sessions.read(
            new_df.select("user_id"), before=commit, where=is_in_lookback
        )
        self.sessions.apply(session_changes(existing_df, new_df, self.gap), commit)

    def result(self) -> DataFrame:
        return self.sessions.read()


class StruggleAlertsJob(StreamJob):
    """Alerts when a student reaches ``failures`` consecutive incorrect submits on one block.

    Submits are processed in arrival order, and only a correct one resets the streak, so the state
    holds the last ``failures`` incorrect submits of each open streak. State is bucketed by student,
    and each micro-batch reads only the buckets for its students. The number of ``buckets`` is
    fixed on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        failures: int = 3,
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        buckets = buckets or _STREAK_BUCKETS
        self.failures = failures
        self.seen = SeenAttempts(spark, f"{self.folder}/seen", with_grades=True)
        key_ddl = "user_id string, block_id string"
        submit_ddl = "is_correct boolean, created_at timestamp_ntz"
        timestamps_ddl = "first_failed_at timestamp_ntz, failed_at timestamp_ntz"
        streak_ddl = f"{key_ddl}, age int, {submit_ddl}"
        self.recent = self._keyed_table(
            "recent", streak_ddl, *_USER_BLOCK_KEY, "age", buckets=buckets
        )
        self.alerts = self._appended_table(
            "alerts", f"src_pos bigint, {key_ddl}, {timestamps_ddl}"
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        submit_cols = [*_USER_BLOCK_KEY, "is_correct", "created_at"]
        new_df = graded_block_submits(self.seen.add(batch_df, commit)).selectExpr(
            *submit_cols, "true as is_new", "src_pos"
        )
        state_df = self.recent.read(
            matching=new_df.select(*_USER_BLOCK_KEY), before=commit
        )
        submits_df = new_df.union(
            state_df.selectExpr(*submit_cols, "false as is_new", "-age as src_pos")
        )
        side_by_side(
            self.spark,
            lambda: self.alerts.write_once(self._alerts(submits_df), commit),
            lambda: self.recent.apply(self._latest(submits_df), commit),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _latest(self, submits_df: DataFrame) -> DataFrame:
        """Return the latest ``failures`` submits per key, marking ended streaks as deleted.

        Spark also applies the window limit before the shuffle, so hot keys are trimmed map-side.
        """
        newest_first = Window.partitionBy(*_USER_BLOCK_KEY).orderBy(
            desc("is_new"), desc("src_pos")
        )
        ranked_df = submits_df.withColumn("age", row_number().over(newest_first))
        is_streak_ended = bool_or("is_correct").over(newest_first)
        return ranked_df.filter(col("age") <= self.failures).withColumn(
            "is_deleted", is_streak_ended
        )

    def _alerts(self, submits_df: DataFrame) -> DataFrame:
        num_slices = min(
            _SLICES_PER_CORE * self.spark.sparkContext.defaultParallelism, _MAX_SLICES
        )
        boundaries = quantile_boundaries(
            submits_df.filter("is_new"), col("src_pos"), num_slices
        )
        grade_lags = {
            f"verdict_{offset}": ("is_correct", offset)
            for offset in range(self.failures + 1)
        }
        *streak_cols, preceding_col = grade_lags
        lagged_df = with_lags(
            submits_df,
            keys=_USER_BLOCK_KEY,
            order=["is_new", "src_pos"],
            slices=when(
                col("is_new"), slice_by_boundaries(col("src_pos"), boundaries)
            ).otherwise(0),
            lags={**grade_lags, "first_failed_at": ("created_at", self.failures - 1)},
        )
        completes_streak = (
            f"not ({' or '.join(streak_cols)}) and {preceding_col} is not false"
        )
        return lagged_df.filter(f"is_new and {completes_streak}").withColumnRenamed(
            "created_at", "failed_at"
        )


class UntestedSubmitsJob(StreamJob):
    """Maintains a table of submits with no trial run on their block in the preceding ``span``.

    Runs count no matter how late they arrive, so a late run can delete submits from the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, span: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, folder)
        self.span = span
        self.seen = SeenAttempts(spark, f"{self.folder}/seen", with_grades=True)
        schema_ddl = (
            "src_pos bigint, user_id string, block_id string, created_at timestamp_ntz, "
            "is_correct boolean"
        )
        self.untested = self._keyed_table(
            "untested", schema_ddl, *_USER_BLOCK_KEY, "created_at"
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        new_df = attempts_with_block(self.seen.add(batch_df, commit))
        candidates_df = attempts_with_block(
            self.seen.read(self.seen.days_of(commit, margin=self.span.days + 1))
        )
        existing_df = self.untested.read(
            matching=new_df.filter(attempt.is_run()).select(*_USER_BLOCK_KEY),
            before=commit,
            where=self.seen.since(commit).holds_time(col("created_at")),
        )
        submits_df = (
            new_df.filter(attempt.is_submit())
            .selectExpr(*self.untested.columns, "true as is_new")
            .union(existing_df.selectExpr("*", "false as is_new"))
        )
        flagged_df = self._with_is_tested(
            submits_df, candidates_df.filter(attempt.is_run())
        )
        # Insert new submits that are untested, and delete existing ones that are now tested.
        changes_df = flagged_df.filter("is_new != is_tested").withColumnRenamed(
            "is_tested", "is_deleted"
        )
        self.untested.apply(changes_df, commit)

    def result(self) -> DataFrame:
        return self.untested.read()

    def _with_is_tested(self, submits_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        """Add ``is_tested``: whether the submit has a matching run in the preceding ``span``.

        With time slots of width ``span``, only two runs need checking: the first in the submit's
        slot and the last in the previous slot.
        """
        slot_index = clock.slot(col("created_at"), self.span)
        run_bounds_df = (
            runs_df.select(
                *_USER_BLOCK_KEY,
                "created_at",
                posexplode(array(slot_index, slot_index + 1)),
            )
            .groupBy(*_USER_BLOCK_KEY, col("col").alias("slot"))
            .agg(
                expr("min(created_at) filter (where pos = 0) as first_in_slot"),
                expr("max(created_at) filter (where pos = 1) as last_before_slot"),
            )
        )
        submitted_at = col("created_at")
        is_tested = (col("first_in_slot") <= submitted_at) | (
            submitted_at - col("last_before_slot") <= clock.interval(self.span)
        )
        return (
            submits_df.withColumn("slot", slot_index)
            .join(run_bounds_df, [*_USER_BLOCK_KEY, "slot"], "left")
            .withColumn("is_tested", is_tested.eqNullSafe(True))
        )
