"""Streaming job tests: results are unaffected by micro-batching, restarts, replays and late data."""

from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from attemptlake import schema
from attemptlake.functions import clock
from attemptlake.queries import streams
from attemptlake.sinks.tables import CommitTable
from attemptlake.sources.tables import read_attempts, read_staged
from attemptlake.streaming import metrics, students
from attemptlake.streaming.ingest import IngestJob
from attemptlake.streaming.replay import replay
from tests.support import model
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.datasets import (
    LONG_ID,
    TICK,
    at,
    make_attempt,
    make_df,
    make_raw_rows,
    read,
    record,
    response,
    staged,
)

SQL_BY_JOB = {
    metrics.ActiveUsersJob: streams.SLIDING_HOURS_SQL,
    metrics.DailyMetricsJob: streams.REFRESHED_METRICS_SQL,
    metrics.DailyReportJob: streams.CLOSED_DAYS_SQL,
    students.StruggleAlertsJob: streams.STRUGGLE_ALERTS_SQL,
    students.StudySessionsJob: streams.DELIVERED_SESSIONS_SQL,
    students.UntestedSubmitsJob: streams.UNTESTED_SUBMITS_SQL,
}


class StreamJobHarness:
    """Writes input batches to a landing table and runs a new job instance for each one."""

    def __init__(self, spark, base_dir, job_factory):
        self.spark = spark
        self.open = partial(job_factory, spark, base_dir / "job")
        self.landing = CommitTable(
            spark, base_dir / "landing", self.open().input_schema
        )
        self.position = 0

    def land(self, *rows):
        if self.landing.schema == schema.STAGED_ATTEMPT_SCHEMA:
            rows = [
                row | {"src_pos": self.position + row["src_pos"]}
                for row in staged(rows)
            ]
        self.position += len(rows)
        self.landing.write(make_df(self.spark, rows, self.landing.schema))

    def deliver(self, *rows):
        self.land(*rows)
        return self.resume()

    def resume(self):
        self.open().catch_up(self.landing.folder.path)
        return self.open().result()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_micro_batch_result_matches_batch_result(spark, awkward_data, tmp_path, job):
    job_factory, position_col = job, col("src_pos")
    if job is metrics.DailyMetricsJob:
        job_factory = partial(job, history=read_attempts(spark, awkward_data))
    if job is metrics.DailyReportJob:
        position_col = clock.slot(col("received_at"), TICK)
    completed_job = replay(
        read_staged(spark, awkward_data),
        position_col,
        job_factory,
        tmp_path,
        deliveries=5,
    )
    assert_matches_sql(completed_job.result(), SQL_BY_JOB[job], awkward_data)


@pytest.mark.parametrize("surviving_writes", [1, 2, 3])
def test_alert_is_emitted_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, surviving_writes
):
    harness = StreamJobHarness(spark, tmp_path, students.StruggleAlertsJob)
    failed_submits = [
        make_attempt("ann", f"2025-12-01 1{9 - i}:00", verdict=False) for i in range(5)
    ]
    assert harness.deliver(
        failed_submits[0], failed_submits[1], failed_submits[1]
    ).isEmpty()
    harness.land(failed_submits[0], failed_submits[2])

    original_write = CommitTable.write
    completed_writes = []

    def write_then_fail(*args):
        completed_writes.append(original_write(*args))
        if len(completed_writes) >= surviving_writes:
            raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(CommitTable, "write", write_then_fail)
        harness.resume()
    expected_alert = (4, "ann", "b1", at("2025-12-01 19:00"), at("2025-12-01 17:00"))
    assert_rows(harness.deliver(*failed_submits[3:]), [expected_alert])


@pytest.mark.parametrize("job", [metrics.DailyReportJob, metrics.RejectMonitorJob])
def test_state_store_recovers_from_failure_after_write(
    spark, tmp_path, monkeypatch, job
):
    daily_batches = [[make_attempt("ann", f"2025-12-0{day} 12:00")] for day in (1, 2)]
    first, second = (
        daily_batches
        if job is metrics.DailyReportJob
        else [make_raw_rows(["7"]), make_raw_rows(["8"])]
    )
    harness = StreamJobHarness(spark, tmp_path, job)
    original_process = job.process

    def process_then_fail(*args):
        original_process(*args)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job, "process", process_then_fail)
        harness.deliver(*first)
    expected = (
        StreamJobHarness(spark, tmp_path / "undisturbed", job)
        .deliver(*first, *second)
        .collect()
    )
    assert expected
    assert_rows(harness.deliver(*second), expected)


def test_stream_shuffle_partitions_are_isolated_from_caller_session(spark, tmp_path):
    StreamJobHarness(spark, tmp_path, metrics.RejectMonitorJob).deliver(
        *make_raw_rows(["7"])
    )
    assert len(list((tmp_path / "job/progress/state/0").glob("[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_retains_only_open_failure_streaks(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, students.StruggleAlertsJob)
    harness.deliver(
        *[
            make_attempt(user, "2025-12-01 10:00", verdict=False)
            for user in ("ann", "bob")
        ]
    )
    harness.deliver(make_attempt("ann", "2025-12-01 11:00", verdict=True))
    assert_rows(harness.open().recent.read().select("user_id"), [("bob",)])


def test_late_attempts_merge_sessions_and_update_session_start(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, students.StudySessionsJob)
    start = at("2025-12-01 23:40")
    end = at("2025-12-02 00:40")
    assert (
        harness.deliver(make_attempt("ann", start), make_attempt("ann", end)).count()
        == 2
    )
    merged_df = harness.deliver(
        make_attempt("ann", "2025-12-02 00:10"), make_attempt("ann", start, "run")
    )
    assert_rows(merged_df, [("ann", start, end, 4, 3)])
    extended_df = harness.deliver(
        make_attempt("ann", start - TICK), make_attempt("ann", end)
    )
    assert_rows(extended_df, [("ann", start - TICK, end, 5, 4)])


def test_late_run_retracts_untested_submits_within_its_window(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, students.UntestedSubmitsJob)
    run_at = at("2025-12-01 23:55")
    window_end = at("2025-12-02 00:05")
    submits = [
        make_attempt("ann", ts)
        for ts in (run_at - TICK, run_at, window_end, window_end + TICK)
    ]
    assert harness.deliver(*submits).count() == 4
    assert_rows(
        harness.deliver(make_attempt("ann", run_at, "run")).select("src_pos"),
        [(0,), (3,)],
    )


def test_daily_report_is_finalized_at_cutoff_and_ignores_late_data(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, metrics.DailyReportJob)
    noon = "2025-12-01 12:00"
    cutoff = at("2025-12-02 07:00")
    next_day_attempt = make_attempt("di", "2025-12-02 03:00")
    assert harness.deliver(make_attempt("ann", noon), next_day_attempt).isEmpty()
    assert harness.deliver(
        make_attempt("bob", noon, received_at=cutoff - TICK)
    ).isEmpty()
    for row in (
        make_attempt("cy", noon, received_at=cutoff),
        make_attempt("straggler", noon),
    ):
        assert_rows(
            harness.deliver(row).select("dt", "unique_users"), [(date(2025, 12, 1), 2)]
        )


def test_micro_batch_rewrites_only_affected_days(spark, awkward_data, tmp_path):
    history_df = read_attempts(spark, awkward_data)
    harness = StreamJobHarness(
        spark, tmp_path, partial(metrics.DailyMetricsJob, history=history_df)
    )
    harness.deliver(
        make_attempt("new", "2025-10-10 12:00"),
        make_attempt(LONG_ID, "2025-10-11 12:00"),
    )
    rewritten_df = harness.open().metrics.log.read_commit(1).drop("is_deleted")
    assert_rows(rewritten_df, [(date(2025, 10, 10), 11, 11)])
    assert_rows(harness.open().set_aside.read().select("user_id"), [(LONG_ID,)])


def test_ingest_rejects_individual_responses_and_is_idempotent(spark, tmp_path, lake):
    day = date(2025, 12, 1)
    responses = [
        response(1, day, [record(is_correct=0), record(lti_user_id=LONG_ID)]),
        response(2, day, [record(lti_user_id="lost")], status=500),
        response(3, day, [7, record(is_correct=1), record(is_correct=None)]),
    ]
    harness = StreamJobHarness(
        spark, tmp_path, partial(IngestJob, attempts=lake.attempts)
    )
    harness.deliver(*responses)
    job = harness.open()
    job.process(make_df(spark, responses, schema.API_RESPONSE_SCHEMA), commit=1)
    assert_rows(job.result().select("id", "user_id", "is_correct"), [(1, "u1", True)])
    assert_rows(job.rejects.read(), [(3, 1, "not_an_object", "7")])
    rejected_responses_df = job.refused.read().select("response_id", "refusal")
    assert_rows(rejected_responses_df, [(1, "long_user_id"), (2, "http_error")])


def test_ingest_matches_row_by_row_load(spark, any_data):
    table = model.Table(read(any_data, "attempts"))
    for api_response in sorted(
        read(any_data, "api_responses"), key=lambda row: row["response_id"]
    ):
        attempts = model.filter_valid(
            map(model.judge, model.extract_records(api_response) or [])
        )
        for row in attempts if model.fits_user_id_limit(attempts) else []:
            table.insert(row)
    assert_rows(streams.stream_ingest(spark, any_data), table.added)


def test_reject_monitor_matches_reference_counts(spark, any_data):
    validated_rows = model.validate_raw(read(any_data, "raw_attempts"))
    rows_by_hour = model.group_by_key(
        validated_rows, lambda row: at(row["received_at"].isoformat(timespec="hours"))
    )
    expected = [
        (hour, reason, count, len(rows), count >= 5 and count * 10 >= len(rows))
        for hour, rows in rows_by_hour.items()
        for reason, count in Counter(row["reject_reason"] for row in rows).items()
        if reason
    ]
    assert_rows(streams.stream_reject_monitor(spark, any_data), expected)
