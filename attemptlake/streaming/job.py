"""Base class for streaming jobs: a directory for the checkpoint and tables, and safe restarts.

Spark may replay a micro-batch after a restart. To keep writes idempotent, every commit is numbered
by micro-batch and computed from the table state before that micro-batch, so a replay either skips
an existing commit or produces the same changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from attemptlake import schema
from attemptlake.session import create_isolated_session
from attemptlake.sinks.tables import CommitTable, UpsertTable
from attemptlake.workspace import checkpoint_df

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that streams from a landing directory and keeps ``result()`` up to date."""

    input_schema = schema.STAGED_ATTEMPT_SCHEMA
    output_mode = "append"
    # Spark commits every state store partition in every micro-batch, so stateful jobs specify how
    # many they need. The count is fixed when the query first starts.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = str(job_dir).rstrip("/")

    def prepare(self) -> None:
        """Seed the tables as commit 0, before the first micro-batch. No-op by default."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that use Spark's state store. No-op by default."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, commit: int) -> None:
        """Apply one micro-batch to the job's tables. ``commit`` starts at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently committed output."""

    def read_landing(self, landing_dir: str) -> DataFrame:
        """Read the Parquet files under a directory recursively, as a stream.

        Each micro-batch includes all available files, so batches that arrive atomically and in
        order are never processed out of order. Stateful jobs read in an isolated session with
        shuffle partitions set to ``state_partitions``.
        """
        session = self.spark
        if self.state_partitions:
            session = create_isolated_session(
                session, {_SHUFFLE_PARTITIONS_CONF: str(self.state_partitions)}
            )
        reader = session.readStream.schema(self.input_schema)
        return reader.option("recursiveFileLookup", True).parquet(landing_dir)

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using ``trigger_interval`` if set, else ``availableNow``."""
        self.prepare()
        trigger = {"availableNow": True}
        if trigger_interval:
            trigger = {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(self.read_landing(landing_dir)).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state when the batch is evaluated. That must happen exactly once, even
        # for a replayed micro-batch that has nothing left to write.
        self.process(
            checkpoint_df(batch_df) if self.state_partitions else batch_df, batch_id + 1
        )

    def _appended_table(self, name: str, ddl: str) -> CommitTable:
        return CommitTable(self.spark, f"{self.folder}/{name}", ddl)

    def _keyed_table(
        self, name: str, ddl: str, *key: str, buckets: int = 1
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", ddl, key, buckets=buckets
        )
