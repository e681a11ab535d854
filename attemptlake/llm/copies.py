"""Deduplicate identical rows into a single *node*, so that each distinct content is searched once.

A row is identified by its ``id`` and its ``variant``, a content hash, while nodes get surrogate
keys. Rows that share an id but differ in content therefore never inherit each other's links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, monotonically_increasing_id

from attemptlake.operators.salting import broadcast_or_salted_join, with_group_min
from attemptlake.workspace import ScratchDir

_ROW_KEY = ["id", "variant"]


def collapse_duplicates(
    grouped: GroupedData, scratch: ScratchDir, *agg_exprs: Column
) -> DataFrame:
    """Return one ``node`` per group, with ``agg_exprs``, the minimum ``id`` and its ``variant``.

    The result is materialized so that node ids stay stable if an executor is lost.
    """
    key_exprs = [F.min("id").alias("id"), min_by("variant", "id").alias("variant")]
    nodes = grouped.agg(*key_exprs, *agg_exprs)
    return scratch.keep(nodes.withColumn("node", monotonically_increasing_id()))


def get_representative_rows(
    target_nodes: DataFrame, nodes: DataFrame, rows: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each ``node`` in ``target_nodes`` once, with the non-key columns of its min-id row."""
    row_keys = scratch.keep(
        nodes.join(target_nodes, "node", "semi").select(*_ROW_KEY, "node")
    )
    return (
        broadcast_or_salted_join(rows, row_keys, _ROW_KEY, ["id"])
        .drop(*_ROW_KEY)
        .distinct()
    )


def with_min_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``least_id``: the minimum ``id`` in a node's ``component``, or its own if it has none."""
    members = components.join(nodes.select("node", "id"), "node")
    min_ids = with_group_min(
        members, ["component"], "least_id", col("id"), salt_by=["node"]
    )
    all_nodes = nodes.join(min_ids.select("node", "least_id"), "node", "left")
    return all_nodes.withColumn("least_id", coalesce("least_id", "id"))
