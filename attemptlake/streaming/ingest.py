"""Streaming ingestion of API responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from attemptlake import schema
from attemptlake.operators import validation
from attemptlake.operators.constraints import has_long_user_id
from attemptlake.operators.responses import is_usable, judge_records
from attemptlake.parallel import side_by_side
from attemptlake.sinks.attempts import AttemptsTable
from attemptlake.streaming.job import StreamJob
from attemptlake.workspace import ScratchDir

_ARRIVAL_ORDER = ["response_id", "pos"]


class IngestJob(StreamJob):
    """Loads each response as a batch, rejecting all of it if unusable or violating a constraint.

    Records are deduplicated against the target table, so late data is never dropped and replays
    are idempotent. ``after_load`` is called after each micro-batch, e.g. to refresh a dashboard.
    """

    input_schema = schema.API_RESPONSE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        attempts: AttemptsTable,
        after_load: Callable[[], None] = lambda: None,
    ):
        super().__init__(spark, job_dir)
        self.attempts = attempts
        self.after_load = after_load
        self.rejects = self._appended_table(
            "rejects", "response_id bigint, pos int, reject_reason string, raw string"
        )
        self.refused = self._appended_table(
            "refused", f"{schema.API_RESPONSE_SCHEMA}, refusal string"
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        with ScratchDir(self.spark) as scratch:
            records = scratch.keep(judge_records(batch_df))
            valid_records = validation.valid_attempts(records, _ARRIVAL_ORDER)
            rejected_records = validation.rejects(records, _ARRIVAL_ORDER)
            rejected_responses, _ = side_by_side(
                self.spark,
                lambda: scratch.keep(_find_rejected_responses(records)),
                lambda: self.rejects.write_once(rejected_records, commit),
            )
            accepted_records = valid_records.join(
                rejected_responses, "response_id", "anti"
            )
            side_by_side(
                self.spark,
                lambda: self.refused.write_once(
                    batch_df.join(rejected_responses, "response_id"), commit
                ),
                lambda: self.attempts.insert(accepted_records, _ARRIVAL_ORDER),
            )
        self.after_load()

    def result(self) -> DataFrame:
        return self.attempts.read()


def _find_rejected_responses(records: DataFrame) -> DataFrame:
    reason = when(~is_usable(), col("outcome")).when(has_long_user_id(), "long_user_id")
    return records.select("response_id", reason.alias("refusal")).dropna().distinct()
