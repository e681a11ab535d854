"""Checkpoint and scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from attemptlake.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured for the cluster.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="attemptlake-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


class ScratchDir(Folder):
    """A uniquely named temporary directory that is deleted when its ``with`` block exits.

    Scratch directories are the only paths this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark, f"{parent or shared_root(spark)}/scratch-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._root, True)

    def keep(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The result is valid until the block exits.

        Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
        This matters in loops: a checkpoint keeps its plan's size estimate, which joins square on
        every iteration.
        """
        path = self.child(uuid.uuid4().hex)
        df.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
