"""Parquet tables with atomic commits.

A plain append that fails midway leaves a partial batch, and a failed overwrite can lose a
partition. Here Spark writes each change to a hidden staging directory, which is then renamed to
``commit_no=<n>``. Committed files are never rewritten or deleted, and if two writers race for the
same commit number, only one succeeds. As with Spark's own streaming checkpoints, the file system
must support atomic directory renames.

Each commit of a partitioned table stores an index of the directories holding each partition, so
the cost of reading one day does not depend on the number of commits.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    input_file_name,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from attemptlake.files import Folder
from attemptlake.operators.ordered import assign_row_numbers
from attemptlake.workspace import ScratchDir

COMMIT_COLUMN = "commit_no"
_COMMIT_METADATA_FILE = "_note.json"
_PARTITION_INDEX_FILE = "_partitions.json"
# Plain Parquet readers skip this directory, so they don't see compacted copies as duplicate rows.
_COMPACTED = "_compacted"


class CommitTable:
    """An append-only table, optionally partitioned by one column within each commit."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition = partition

    def commits(self, before: int | None = None) -> list[int]:
        """Return the commit numbers in ascending order, optionally only those below ``before``."""
        numbers = sorted(
            int(value)
            for value in _parse_partition_values(COMMIT_COLUMN, self.folder.names())
        )
        return [number for number in numbers if before is None or number < before]

    def next_commit(self) -> int:
        """Return the next commit number."""
        return max(self.commits(), default=-1) + 1

    def partitions(self, commit: int) -> list[str]:
        """Return the partition values in a commit, as strings."""
        return _parse_partition_values(
            self.partition, self.folder.names(f"{COMMIT_COLUMN}={commit}")
        )

    def note(self, before: int | None = None) -> dict:
        """Return the latest commit's metadata, or an empty dict if there is none."""
        commits = self.commits(before)
        if not commits or not self.folder.has(
            path := f"{COMMIT_COLUMN}={commits[-1]}/{_COMMIT_METADATA_FILE}"
        ):
            return {}
        return json.loads(self.folder.read_text(path))

    def write(
        self,
        df: DataFrame,
        commit: int | None = None,
        metadata: dict | None = None,
        replaced: Iterable = (),
        rebalance: bool = True,
    ) -> int:
        """Write ``df`` and a small ``metadata`` dict as a new commit, and return its number.

        Existing rows in the ``replaced`` partitions are logically deleted. Without ``rebalance``,
        rows are written without an extra shuffle. Raises ``FileExistsError`` if the commit exists.
        """
        commit = self.next_commit() if commit is None else commit
        df = df.select(*self.columns)
        with self._publishing(commit, metadata) as staging_dir:
            if not self.partition:
                df.write.parquet(staging_dir.path)
                return commit
            # Unlike repartition, the rebalance hint splits skewed partitions.
            df = df.hint("rebalance", self.partition) if rebalance else df
            df.write.partitionBy(self.partition).parquet(staging_dir.path)
            index = self._index(commit) | {str(value): [] for value in replaced}
            for value in _parse_partition_values(self.partition, staging_dir.names()):
                index.setdefault(value, []).append(f"{COMMIT_COLUMN}={commit}")
            staging_dir.write_text(_PARTITION_INDEX_FILE, json.dumps(index))
        return commit

    def write_once(self, df: DataFrame, commit: int) -> None:
        """Write ``df`` as ``commit`` unless that commit exists, so that retries are idempotent."""
        if commit not in self.commits():
            self.write(df, commit)

    def read(
        self, partitions: Iterable | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions. Other partitions are pruned before file listing."""
        if not self.partition:
            return self.read_commits(self.commits(before)).drop(COMMIT_COLUMN)
        return self.read_partitions(partitions, before).drop(COMMIT_COLUMN)

    def read_partitions(
        self, partitions: Iterable | None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, including the ``commit_no`` column."""
        index = self._index(before)
        selected = sorted(
            index if partitions is None else index.keys() & map(str, partitions)
        )
        paths = [
            f"{parent}/{self.partition}={value}"
            for value in selected
            for parent in index[value]
        ]
        df = self._scan([path for path in paths if not path.startswith(_COMPACTED)])
        if compacted_paths := [path for path in paths if path.startswith(_COMPACTED)]:
            df = df.union(self._scan(compacted_paths, base=_COMPACTED))
        return df

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows added by one commit."""
        return self.read_commits([commit]).drop(COMMIT_COLUMN)

    def read_commits(self, commits: Iterable[int]) -> DataFrame:
        """Read the given commits, including the ``commit_no`` column."""
        return self._scan([f"{COMMIT_COLUMN}={commit}" for commit in commits])

    def compact(self, max_rows: int = 1_000_000) -> list:
        """Rewrite the partitions whose files are too small or too large, and return their values.

        Afterwards no file exceeds ``max_rows`` rows, and a partition of ``n`` rows has at most
        ``ceil(2 * n / max_rows)`` files. The compacted files are written first and activated by one
        metadata-only commit, so readers see every row exactly once even if this is interrupted.
        Streaming tables, whose commits are numbered by micro-batch, must not be compacted.
        """
        commit = self.next_commit()
        to_compact = dict(
            self.read(before=commit)
            .select(self.partition, input_file_name().alias("file"))
            .groupBy(self.partition, "file")
            .count()
            .groupBy(self.partition)
            .agg(
                *map(
                    expr,
                    [
                        "sum(count) as size",
                        "max(count) as largest",
                        "count(*) as files",
                    ],
                )
            )
            .filter(f"largest > {max_rows} or files > ceil(2 * size / {max_rows})")
            .select(col(self.partition).cast("string"), "size")
            .collect()
        )
        if to_compact:
            path = self._write_compacted(
                self.read(to_compact, before=commit), to_compact, max_rows
            )
            with self._publishing(commit, self.note(commit)) as staging_dir:
                index = self._index(commit) | {value: [path] for value in to_compact}
                staging_dir.write_text(_PARTITION_INDEX_FILE, json.dumps(index))
        return sorted(to_compact)

    def _write_compacted(
        self, df: DataFrame, row_counts: Mapping[str, int], max_rows: int
    ) -> str:
        """Write each partition with one task per full file, so at most half are undersized."""
        task_counts = lit(
            [max(1, row_count // max_rows) for row_count in row_counts.values()]
        )
        partition_value = col(self.partition).cast("string")
        num_tasks = map_from_arrays(lit(list(row_counts)), task_counts)[partition_value]
        salted_df = df.repartition(
            self.partition, pmod(xxhash64(*self.columns), num_tasks)
        )
        compacted_table = CommitTable(
            self.spark, self.folder.child(_COMPACTED), self.schema
        )
        with compacted_table._publishing(
            commit := compacted_table.next_commit()
        ) as staging_dir:
            writer = salted_df.write.option("maxRecordsPerFile", max_rows)
            writer.partitionBy(self.partition).parquet(staging_dir.path)
        return f"{_COMPACTED}/{COMMIT_COLUMN}={commit}"

    @contextmanager
    def _publishing(
        self, commit: int, metadata: dict | None = None
    ) -> Iterator[Folder]:
        """Yield a hidden staging directory, and commit it if the block succeeds."""
        with ScratchDir(self.spark, self.folder.child("_pending")) as scratch:
            yield (staging_dir := Folder(self.spark, scratch.child("rows")))
            if metadata:
                staging_dir.write_text(_COMMIT_METADATA_FILE, json.dumps(metadata))
            self.folder.adopt(staging_dir.path, f"{COMMIT_COLUMN}={commit}")

    def _index(self, before: int | None) -> dict[str, list[str]]:
        """Load the index that maps each partition value to the directories holding its rows."""
        if not (commits := self.commits(before)):
            return {}
        return json.loads(
            self.folder.read_text(
                f"{COMMIT_COLUMN}={commits[-1]}/{_PARTITION_INDEX_FILE}"
            )
        )

    def _scan(self, paths: Sequence[str], base: str = "") -> DataFrame:
        schema = f"{self.schema}, {COMMIT_COLUMN} bigint"
        if not paths:
            return self.spark.sql(
                f"select inline(cast(null as array<struct<{schema}>>)) limit 0"
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.child(base)
        )
        return reader.parquet(*map(self.folder.child, paths)).select(
            *self.columns, COMMIT_COLUMN
        )


class PartitionOverwriteTable(CommitTable):
    """A table that overwrites whole partitions, so that reruns are idempotent."""

    def replace(self, df: DataFrame, partitions: Iterable) -> None:
        """Overwrite the given partitions with ``df``, clearing any for which it has no rows."""
        self.write(df, replaced=partitions)


class UpsertTable:
    """A merge-on-read table with one row per key. Commits hold changes, and the latest one wins.

    Every ``snapshot_every``-th commit is a full snapshot, so readers never need older commits.
    With several ``buckets``, rows are partitioned by a hash of the first key column, and a lookup
    lists and reads only the buckets for its keys. The first commit fixes the bucket count: a
    different value passed later is ignored, since it would map stored keys to the wrong buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 32,
        buckets: int = 1,
    ):
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        log_schema = f"{schema}, is_deleted boolean"
        self.log = CommitTable(spark, path, log_schema)
        buckets = self.log.note().get("buckets", buckets)
        if buckets > 1:
            self.log = CommitTable(
                spark, path, f"{log_schema}, bucket bigint", partition="bucket"
            )
        self.buckets = buckets
        self._bucket = pmod(xxhash64(self.key[0]), lit(buckets))
        self.snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must be unique by key."""
        self.apply(df.withColumn("is_deleted", lit(False)), commit)

    def apply(self, changes: DataFrame, commit: int | None = None) -> None:
        """Upsert rows, or delete their keys where ``is_deleted`` is true.

        If ``commit`` exists, the changes have already been applied and are skipped.
        """
        if commit is None:
            commit = self.log.next_commit()
        elif commit in self.log.commits():
            return
        changes = changes.withColumn("bucket", self._bucket).select(*self.log.columns)
        is_snapshot = commit % self.snapshot_every == 0
        if is_snapshot and (prior_commits := self._needed_commits(commit)):
            history = self.log.read_commits(prior_commits)
            changes = self._latest(
                history.unionByName(changes.withColumn(COMMIT_COLUMN, lit(commit)))
            )
        replaced = range(self.buckets) if is_snapshot else ()
        self.log.write(changes, commit, {"buckets": self.buckets}, replaced)

    def read(
        self,
        matching: DataFrame | None = None,
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to the key columns in ``matching``.

        ``where`` is pushed down to skip files, so it filters old row versions too. Once it holds
        for one version of a key, it must therefore hold for every later version.
        """
        commits = self._needed_commits(before)
        if matching is not None and self.buckets > 1 and commits:
            buckets = [
                bucket
                for (bucket,) in matching.select(self._bucket).distinct().collect()
            ]
            pruned_df = self.log.read_partitions(buckets, commits[-1] + 1)
            history = pruned_df.filter(col("bucket").isin(buckets))
        else:
            history = self.log.read_commits(commits)
        if where is not None:
            history = history.filter(where)
        if matching is not None:
            history = history.join(matching.distinct(), matching.columns, "semi")
        if len(commits) > 1:
            history = self._latest(history)
        return history.filter("not is_deleted").select(*self.columns)

    def _needed_commits(self, before: int | None) -> list[int]:
        commits = self.log.commits(before)
        last_snapshot = max(
            (n for n in commits if n % self.snapshot_every == 0), default=0
        )
        return [commit for commit in commits if commit >= last_snapshot]

    def _latest(self, history: DataFrame) -> DataFrame:
        value_cols = [name for name in self.log.columns if name not in self.key]
        latest_df = history.groupBy(*self.key).agg(
            max_by(struct(*value_cols), COMMIT_COLUMN).alias("row")
        )
        return latest_df.select(*self.key, "row.*").filter("not is_deleted")


@dataclass(frozen=True)
class TableStats:
    """An ``AutoIncrementTable``'s row count, highest serial number and row counts per receipt."""

    row_cnt: int = 0
    last_serial: int | None = None
    receipts: dict[str, int] = field(default_factory=dict)


class AutoIncrementTable(CommitTable):
    """An append-only table whose first column is a serial number assigned in arrival order.

    Every commit stores the ``TableStats`` as metadata, so appending never scans existing data.
    """

    first_serial = 1

    def totals(self, before: int | None = None) -> TableStats:
        """Return the table statistics as of the latest commit."""
        return TableStats(**self.note(before))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from rows with serial numbers. No-op if it already has commits."""
        if not self.commits():
            self.append_numbered(df, 0)

    def append_numbered(self, df: DataFrame, commit: int) -> None:
        """Append rows, preserving their existing serial numbers."""
        old_stats = self.totals(commit)
        max_serial = greatest(F.max(self.columns[0]), lit(old_stats.last_serial))
        count, last_serial = df.agg(F.count("*"), max_serial).first()
        new_stats = TableStats(
            old_stats.row_cnt + count, last_serial, old_stats.receipts
        )
        self.write(df, commit, asdict(new_stats))

    def append(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        receipt: Column | None = None,
        commit: int | None = None,
    ) -> Counter:
        """Number the rows in ``order_by`` order and append them. Empty input creates no commit.

        Returns the number of rows added per ``receipt``, a label such as the batch. These counts
        are committed atomically with the rows, so a restarted job can tell what it has loaded.
        """
        commit = self.next_commit() if commit is None else commit
        old_stats = self.totals(commit)
        start = (
            self.first_serial
            if old_stats.last_serial is None
            else old_stats.last_serial + 1
        )
        numbered_df, row_counts = assign_row_numbers(
            df, order_by, self.columns[0], start, receipt
        )
        if count := row_counts.total():
            receipts = Counter(old_stats.receipts) + (
                Counter() if receipt is None else row_counts
            )
            new_stats = TableStats(
                old_stats.row_cnt + count, start + count - 1, dict(receipts)
            )
            self.write(numbered_df, commit, asdict(new_stats), rebalance=False)
        return row_counts

    def read_receipt(self, receipt: str) -> DataFrame:
        """Read the rows appended under a receipt label, scanning only the commits that added them.

        Within each ``append``, receipt labels must have been non-decreasing in row order.
        """
        commits, predicate = [], lit(False)
        stats = self.totals()
        for commit in reversed(self.commits()):
            if receipt not in stats.receipts:
                break
            old_stats = self.totals(commit)
            counts = Counter(stats.receipts) - Counter(old_stats.receipts)
            if receipt in counts:
                end = stats.last_serial - sum(
                    counts[label] for label in counts if label > receipt
                )
                predicate |= col(self.columns[0]).between(
                    end - counts[receipt] + 1, end
                )
                commits.append(commit)
            stats = old_stats
        return self.read_commits(commits).filter(predicate).drop(COMMIT_COLUMN)


def _parse_partition_values(column: str, names: Iterable[str]) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]
