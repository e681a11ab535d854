"""Streaming jobs that maintain dashboard metrics, the daily report and data quality metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    make_interval,
    session_window,
)

from attemptlake import schema
from attemptlake.functions import clock
from attemptlake.operators import report, validation
from attemptlake.operators.calendar import DayRange, with_day, filter_by_days
from attemptlake.operators.constraints import has_long_user_id
from attemptlake.operators.dashboard import (
    apply_metric_deltas,
    daily_activity,
    compute_metric_deltas,
)
from attemptlake.operators.dedupe import find_candidate_matches
from attemptlake.operators.quality import RUN_DELAY
from attemptlake.parallel import side_by_side
from attemptlake.streaming.job import StreamJob
from attemptlake.streaming.seen import SeenAttempts
from attemptlake.workspace import checkpoint_df


class DailyMetricsJob(StreamJob):
    """Maintains exact daily active user and attempt counts over ``history`` and the stream.

    Counts are incremental: each micro-batch adds only its new attempt keys and the users not yet
    seen on that day. ``history`` must therefore be identical across restarts. Rows whose user id
    is too long are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history
        self.seen = SeenAttempts(spark, f"{self.folder}/seen")
        self.set_aside = self._appended_table("set_aside", schema.STAGED_ATTEMPT_SCHEMA)
        self.metrics = self._keyed_table(
            "metrics", "dt date, dau bigint, attempt_cnt bigint", "dt"
        )

    def prepare(self) -> None:
        self.metrics.upsert(daily_activity(self.history), commit=0)

    def process(self, batch_df: DataFrame, commit: int) -> None:
        side_by_side(
            self.spark,
            lambda: self.set_aside.write_once(
                batch_df.filter(has_long_user_id()), commit
            ),
            lambda: self.seen.add(batch_df.filter(~has_long_user_id()), commit),
        )
        incoming_df = self.seen.read_commit(commit)
        existing_df = find_candidate_matches(incoming_df, self._history_on)
        new_df = checkpoint_df(
            incoming_df.join(existing_df, schema.ATTEMPT_KEY, "anti")
        )

        def read_prior_activity(days: list[date]) -> DataFrame:
            streamed_df = self.seen.read(days, before=commit).select("dt", "user_id")
            return streamed_df.union(self._history_on(days).select("dt", "user_id"))

        is_affected_day = clock.is_in_dates("dt", self.seen.days_of(commit))
        metrics_df = self.metrics.read(before=commit, where=is_affected_day)
        deltas_df = compute_metric_deltas(
            new_df.withColumn("is_correct", lit(None).cast("boolean")),
            read_prior_activity,
        )
        self.metrics.upsert(apply_metric_deltas(metrics_df, deltas_df), commit=commit)

    def result(self) -> DataFrame:
        return self.metrics.read()

    def _history_on(self, days: list[date]) -> DataFrame:
        day_range = DayRange(min(days, default=None), max(days, default=None))
        return filter_by_days(self.history, day_range).filter(
            clock.is_in_dates("dt", days)
        )


class DailyReportJob(StreamJob):
    """Emits each day's report once, when arrival time passes the day's end plus ``run_delay``.

    Rows are grouped by event time, but days are finalized by *arrival* time, which a tumbling
    window can't express. Instead, each row opens a session window on arrival time that lasts until
    its day's cutoff; for a late row that window is empty. All windows for a day close together,
    and the watermark emits them and evicts their state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_delay: timedelta = RUN_DELAY,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder)
        self.run_delay = run_delay
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        self.report = self._appended_table(
            "report", f"dt date, {schema.REPORT_METRICS_SCHEMA}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # feed_time only advances at the daily cutoff, so a user's rows aggregate before the shuffle.
        oldest_open_day = (col("received_at") - clock.interval(self.run_delay)).cast(
            "date"
        )
        gap_duration = make_interval(hours=(datediff("dt", oldest_open_day) + 1) * 24)
        return (
            with_day(stream_df)
            .withColumn(
                "feed_time",
                clock.as_utc_timestamp(oldest_open_day.cast("timestamp_ntz")),
            )
            .withWatermark("feed_time", "0 seconds")
            .groupBy("dt", "user_id", session_window("feed_time", gap_duration))
            .agg(*report.attempt_count_aggs())
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        if batch_df.isEmpty():
            return
        daily_df = batch_df.groupBy("dt").agg(
            count("*").alias("unique_users"), *report.sum_count_aggs()
        )
        self.report.write_once(report.with_success_rate(daily_df).coalesce(1), commit)

    def result(self) -> DataFrame:
        return self.report.read()


class RejectMonitorJob(StreamJob):
    """Counts rejected records by arrival hour and reason, and alerts when a reason spikes.

    There is no watermark, so late records always count and state (one row per hour) never expires.
    """

    input_schema = schema.RAW_RECORD_SCHEMA
    output_mode = "update"
    state_partitions = 4

    def __init__(
        self, spark: SparkSession, folder: str, min_rejects: int = 5, min_pct: int = 10
    ):
        super().__init__(spark, folder)
        self.min_rejects = min_rejects
        self.min_pct = min_pct
        schema_ddl = (
            "hour_start timestamp_ntz, reject_reason string, reject_cnt bigint, "
            "received_cnt bigint, alert boolean"
        )
        self.hours = self._keyed_table(
            "hours", schema_ddl, "hour_start", "reject_reason"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hour_start = clock.slot_start(
            clock.slot(col("received_at"), clock.HOUR), clock.HOUR
        )
        map_entries = [
            f"'{reason}', count_if(reject_reason = '{reason}')"
            for reason in validation.VALIDATION_RULES
        ]
        return (
            validation.judge_raw(stream_df)
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                count("*").alias("received_cnt"),
                expr(f"map({', '.join(map_entries)}) as rejects"),
            )
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        reject_cnt = col("reject_cnt")
        received_cnt = col("received_cnt")
        should_alert = (reject_cnt >= self.min_rejects) & (
            reject_cnt * 100 >= received_cnt * self.min_pct
        )
        reasons_df = batch_df.select(
            "*", explode("rejects").alias("reject_reason", "reject_cnt")
        )
        updates_df = reasons_df.filter("reject_cnt > 0").withColumn(
            "alert", should_alert
        )
        self.hours.upsert(updates_df, commit=commit)

    def result(self) -> DataFrame:
        return self.hours.read()


class ActiveUsersJob(StreamJob):
    """Maintains exact active user and attempt counts in sliding windows of ``steps * step``.

    A row is counted only if it arrives less than ``max_delay`` after its event time. Each
    micro-batch recomputes only the windows that contain one of its new attempts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step: timedelta = timedelta(minutes=15),
        steps: int = 4,
        max_delay: timedelta = RUN_DELAY,
    ):
        super().__init__(spark, folder)
        self.step = step
        self.steps = steps
        self.max_delay = max_delay
        self.seen = SeenAttempts(spark, f"{self.folder}/seen")
        schema_ddl = (
            "window_start timestamp_ntz, active_users bigint, attempt_cnt bigint"
        )
        self.windows = self._keyed_table("windows", schema_ddl, "window_start")

    def process(self, batch_df: DataFrame, commit: int) -> None:
        is_on_time = col("received_at") - col("created_at") < clock.interval(
            self.max_delay
        )
        step_index = clock.slot(col("created_at"), self.step).alias("step")
        new_df = self.seen.add(batch_df.filter(is_on_time), commit)
        affected_windows_df = (
            new_df.select(step_index).select(self._windows_of_step()).distinct()
        )
        margin_days = (self.steps * self.step).days + 1
        counts_df = (
            self.seen.read(self.seen.days_of(commit, margin_days))
            .select("user_id", step_index)
            .select("user_id", self._windows_of_step())
            .join(affected_windows_df, "window", "semi")
            .groupBy("window")
            .agg(
                expr("count(distinct user_id) active_users"),
                expr("count(*) attempt_cnt"),
            )
            .withColumn("window_start", clock.slot_start(col("window"), self.step))
        )
        self.windows.upsert(counts_df, commit=commit)

    def result(self) -> DataFrame:
        return self.windows.read()

    def _windows_of_step(self) -> Column:
        return explode(expr(f"sequence(step - {self.steps - 1}, step)")).alias("window")
