"""The layout of the data lake that the batch jobs write to."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from attemptlake import schema
from attemptlake.operators import dashboard, sketches
from attemptlake.sinks.attempts import AttemptsTable
from attemptlake.sinks.gradebook import Gradebook
from attemptlake.sinks.sheet import ReportSheet
from attemptlake.sinks.tables import CommitTable, UpsertTable, PartitionOverwriteTable

_REJECT_SCHEMA = "batch_date date, reject_reason string, raw string"
_RECOVERED_SCHEMA = f"batch_date date, reject_reason string, {schema.ATTEMPT_SCHEMA}"

RUN_SUMMARY_SCHEMA = (
    "dt date, status string, received_cnt bigint, processed_cnt bigint, skipped_cnt bigint, "
    "inserted_cnt bigint, report_rows bigint, stored_cnt bigint, request_cnt bigint, error string, "
    "delivered_cnt bigint, database_cnt bigint, run_no int, duration_seconds double"
)


class Lake:
    """The tables under one root directory. Each is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table or export under the root."""
        return f"{self.root}/{name}"

    @cached_property
    def responses(self) -> CommitTable:
        """All API responses; one commit per extract."""
        return CommitTable(
            self.spark, self.path("responses"), schema.API_RESPONSE_SCHEMA
        )

    @cached_property
    def records(self) -> CommitTable:
        """Raw records from usable responses; one commit per extract."""
        ddl = "response_id bigint, pos int, raw string"
        return CommitTable(self.spark, self.path("records"), ddl)

    @cached_property
    def requests(self) -> CommitTable:
        """Request outcomes; one commit per extract, with completeness recorded in its metadata."""
        ddl = (
            "client string, start_text string, end_text string, try_cnt bigint, "
            "response_id bigint, record_cnt bigint"
        )
        return CommitTable(self.spark, self.path("requests"), ddl)

    @cached_property
    def unusable_responses(self) -> UpsertTable:
        """Rejected API responses, with the rejection reason."""
        ddl = f"{schema.API_RESPONSE_SCHEMA}, outcome string"
        return UpsertTable(
            self.spark, self.path("unusable_responses"), ddl, ["response_id"]
        )

    @cached_property
    def quarantine(self) -> PartitionOverwriteTable:
        """Rejected raw records, partitioned by batch date."""
        ddl = f"src_pos bigint, {_REJECT_SCHEMA}"
        return PartitionOverwriteTable(
            self.spark, self.path("quarantine"), ddl, "batch_date"
        )

    @cached_property
    def run_quarantine(self) -> PartitionOverwriteTable:
        """Records rejected by the daily runs, partitioned by requested day."""
        ddl = f"response_id bigint, pos int, {_REJECT_SCHEMA}"
        return PartitionOverwriteTable(
            self.spark, self.path("run_quarantine"), ddl, "batch_date"
        )

    @cached_property
    def recovered(self) -> UpsertTable:
        """Repaired raw records, ready to be loaded like any validated batch."""
        ddl = f"src_pos bigint, {_RECOVERED_SCHEMA}"
        key = ["batch_date", "src_pos"]
        return UpsertTable(self.spark, self.path("recovered"), ddl, key)

    @cached_property
    def run_recovered(self) -> UpsertTable:
        """Repaired records from the daily runs."""
        ddl = f"response_id bigint, pos int, {_RECOVERED_SCHEMA}"
        key = ["response_id", "pos"]
        return UpsertTable(self.spark, self.path("run_recovered"), ddl, key)

    @cached_property
    def record_outcomes(self) -> PartitionOverwriteTable:
        """The outcome of every raw record in the latest ingest of each batch."""
        ddl = "src_pos bigint, batch_date date, outcome string"
        return PartitionOverwriteTable(
            self.spark, self.path("record_outcomes"), ddl, "batch_date"
        )

    @cached_property
    def refused_batches(self) -> UpsertTable:
        """Batches that violated a constraint, with their violation counts."""
        ddl = (
            "batch_date date, row_cnt bigint, null_cnt bigint, long_user_cnt bigint, "
            "bad_type_cnt bigint, first_bad_pos bigint"
        )
        return UpsertTable(
            self.spark, self.path("refused_batches"), ddl, ["batch_date"]
        )

    @cached_property
    def attempts(self) -> AttemptsTable:
        """The stored attempts."""
        return AttemptsTable(self.spark, self.path("attempts"))

    @cached_property
    def gradebook(self) -> Gradebook:
        """The latest grade per student and block."""
        return Gradebook(self.spark, self.path("gradebook"))

    @cached_property
    def sheet(self) -> ReportSheet:
        """The append-only report sheet, with the rows from every run."""
        return ReportSheet(self.spark, self.path("report_sheet"))

    @cached_property
    def daily_report(self) -> UpsertTable:
        """The deduplicated report, with one row per day."""
        ddl = f"{schema.REPORT_ROW_SCHEMA}, action string"
        return UpsertTable(self.spark, self.path("daily_report"), ddl, ["created_at"])

    @cached_property
    def undated_rows(self) -> CommitTable:
        """Undated sheet rows that could not be migrated to the daily report."""
        return CommitTable(
            self.spark, self.path("undated_rows"), schema.SHEET_ROW_SCHEMA
        )

    @cached_property
    def runs(self) -> UpsertTable:
        """The success or error summary of each day's run."""
        return UpsertTable(self.spark, self.path("runs"), RUN_SUMMARY_SCHEMA, ["dt"])

    @cached_property
    def run_log(self) -> CommitTable:
        """The full history of run summaries. Commit metadata holds the run count per day."""
        return CommitTable(self.spark, self.path("run_log"), RUN_SUMMARY_SCHEMA)

    @cached_property
    def daily_figures(self) -> CommitTable:
        """Daily metrics for the dashboard cards; each commit is a full snapshot."""
        return CommitTable(
            self.spark, self.path("daily_figures"), dashboard.DAILY_METRICS_SCHEMA
        )

    @cached_property
    def cards(self) -> PartitionOverwriteTable:
        """The dashboard cards as of the latest refresh."""
        ddl = (
            "date_filter string, card string, label string, cnt bigint, second_cnt bigint, "
            "sort_rank int"
        )
        return PartitionOverwriteTable(self.spark, self.path("cards"), ddl, "card")

    @cached_property
    def user_sketches(self) -> UpsertTable:
        """One sketch of the active students per day."""
        return UpsertTable(
            self.spark, self.path("user_sketches"), sketches.USER_SKETCH_SCHEMA, ["dt"]
        )

    @cached_property
    def key_filter(self) -> CommitTable:
        """The Bloom filter of the stored keys; each commit holds a complete filter."""
        return CommitTable(
            self.spark, self.path("key_filter"), sketches.BLOOM_FILTER_SCHEMA
        )
