"""The attempts table: insert-only, unique by attempt key and partitioned by day."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from attemptlake import schema
from attemptlake.operators.calendar import with_day
from attemptlake.operators.constraints import ConstraintViolation, verify_table
from attemptlake.operators.dedupe import new_attempts, find_candidate_matches
from attemptlake.sinks.tables import COMMIT_COLUMN, AutoIncrementTable
from attemptlake.workspace import checkpoint_df

# The directory of registered catalog names, and the table property that tracks their sync progress.
_SQL_NAMES = "_sql_names"
_SHOWN_BEFORE = "attemptlake.shown_before"


class AttemptsTable(AutoIncrementTable):
    """The dashboard's source table. Any Parquet reader can read its directory directly."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schema.STORED_ATTEMPT_SCHEMA}, dt date", partition="dt"
        )

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        self.folder.create()

    def register(self, name: str) -> None:
        """Register the table in the Spark SQL catalog as ``name``.

        The name is saved in the table's directory, so every later load updates the catalog too,
        regardless of which job runs it.
        """
        self.create()
        self.spark.sql(
            f"create table if not exists identifier(:name) ({self.schema}, {COMMIT_COLUMN} bigint) "
            f"using parquet partitioned by ({COMMIT_COLUMN}, dt) location :path",
            args={"name": name, "path": self.folder.path},
        )
        if not self.folder.has(f"{_SQL_NAMES}/{name}"):
            self.folder.write_text(f"{_SQL_NAMES}/{name}", "")
        self._show_in_sql()

    def import_history(self, history: DataFrame) -> None:
        """Insert historical attempts whose keys are not yet stored, preserving their ids.

        Raises ``ConstraintViolation`` without writing if the result would violate a constraint.
        """
        commit = self.next_commit()
        existing_df = self.read(before=commit)
        new_df = history.join(
            existing_df.select(*schema.ATTEMPT_KEY), schema.ATTEMPT_KEY, "anti"
        )
        # The count reads only the key columns, which keeps a repeated import cheap.
        if not new_df.count():
            return
        if self.commits(commit):
            new_df = checkpoint_df(new_df)
            if not existing_df.join(new_df, "id", "semi").isEmpty():
                raise ConstraintViolation("ids that other stored attempts already have")
        verify_table(new_df)
        self.append_numbered(new_df, commit)

    def insert(
        self,
        attempts: DataFrame,
        order_by: Sequence[str],
        receipt: Column | None = None,
    ) -> Counter:
        """Insert the first record for each new key, assigning ids in ``order_by`` order.

        The caller must validate the constraints. Reads only the date partitions that the attempts
        fall in, and shuffles twice: by key and by arrival order.
        """
        self._show_in_sql()
        commit = self.next_commit()
        df = attempts.select(*order_by, *schema.ATTEMPT_COLUMNS)
        existing_df = find_candidate_matches(df, partial(self.read, before=commit))
        return self.append(
            new_attempts(df, existing_df, order_by), order_by, receipt, commit
        )

    def write(self, df: DataFrame, *args, **kwargs) -> int:
        """Commit attempts partitioned by day and sync the catalog."""
        commit = super().write(with_day(df), *args, **kwargs)
        self._show_in_sql()
        return commit

    def _show_in_sql(self) -> None:
        """Add missing partitions to the catalog, including those left by an interrupted job."""
        for name in filter(
            self.spark.catalog.tableExists, self.folder.names(_SQL_NAMES)
        ):
            sql = partial(self.spark.sql, args={"name": name})
            properties = dict(sql("show tblproperties identifier(:name)").collect())
            commits = [
                n for n in self.commits() if n >= int(properties.get(_SHOWN_BEFORE, 0))
            ]
            partition_specs = " ".join(
                f"partition ({COMMIT_COLUMN} = {commit}, dt = '{day}')"
                for commit in commits
                for day in self.partitions(commit)
            )
            if partition_specs:
                sql(
                    f"alter table identifier(:name) add if not exists {partition_specs}"
                )
                sync_property = f"'{_SHOWN_BEFORE}' = '{commits[-1] + 1}'"
                sql(
                    f"alter table identifier(:name) set tblproperties ({sync_property})"
                )
