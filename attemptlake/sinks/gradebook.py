"""The gradebook: each student's latest grade per block, with its delivery URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from attemptlake.operators.blocks import graded_block_submits
from attemptlake.sinks.tables import UpsertTable
from attemptlake.workspace import checkpoint_df

_USER_BLOCK_KEY = ["user_id", "block_id"]
_SCHEMA = (
    "user_id string, block_id string, is_correct boolean, graded_at timestamp_ntz, "
    "lis_outcome_service_url string, action string"
)


class Gradebook(UpsertTable):
    """Latest grades. ``action`` is kept, updated or inserted, relative to the seeded table."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        super().__init__(spark, path, _SCHEMA, _USER_BLOCK_KEY, buckets=buckets)

    def seed(self, attempts: DataFrame) -> None:
        """Initialize the gradebook from stored attempts. No-op if it already has commits."""
        if not self.log.commits():
            self.upsert(_latest_grades(attempts).withColumn("action", lit("kept")))

    def merge(self, new_attempts: DataFrame) -> None:
        """Upsert grades from one or more batches, writing only changed (user, block) pairs.

        A grade is replaced only by a strictly later one, so batches can be merged in any order
        and more than once.
        """
        latest_df = checkpoint_df(_latest_grades(new_attempts))
        current_df = self.read(matching=latest_df.select(*_USER_BLOCK_KEY)).selectExpr(
            *_USER_BLOCK_KEY, "graded_at as current_at", "action"
        )
        self.upsert(
            latest_df.join(current_df, _USER_BLOCK_KEY, "left")
            .filter("current_at is null or graded_at > current_at")
            .withColumn(
                "action", expr("if(action != 'inserted', 'updated', 'inserted')")
            )
        )


def _latest_grades(attempts: DataFrame) -> DataFrame:
    grade = expr("struct(created_at as graded_at, is_correct, lis_outcome_service_url)")
    latest_df = (
        graded_block_submits(attempts)
        .groupBy(*_USER_BLOCK_KEY)
        .agg(F.max(grade).alias("grade"))
    )
    return latest_df.select(*_USER_BLOCK_KEY, "grade.*")
