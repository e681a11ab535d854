"""Connected components by alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, greatest, least

from attemptlake.operators.salting import with_group_min
from attemptlake.workspace import ScratchDir, checkpoint_df


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each ``node`` that has a neighbour with its ``component``: the minimum reachable node.

    Each task first contracts ``edges_per_task`` edges in memory, so the shuffle iterations only
    have to merge components that span tasks.
    """
    high = greatest(src_col, dst_col)
    low = least(src_col, dst_col)
    edges = checkpoint_df(
        input_edges.select(high.alias("high"), low.alias("low")).filter("high != low")
    )
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_batch_to_stars, _rebatch(batches, edges_per_task))

    edges = checkpoint_df(
        edges.coalesce(num_tasks).mapInArrow(contract_partition, edges.schema)
    )
    if not _is_star_forest(edges):
        edges = _contract_until_converged(edges)
    nodes = explode(array("high", "low")).alias("node")
    return edges.select(nodes, col("low").alias("component")).distinct()


def label_components(endpoints: np.ndarray, node_cnt: int) -> np.ndarray:
    """Return each node's component label, given edges as a 2 x N array of 0-based node indices."""
    root = np.arange(node_cnt)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``; the last batch may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            buffer = [combined.slice(batch_size)]
            yield combined.slice(0, batch_size)
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _contract_batch_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract each connected component within a batch to a star, without a shuffle."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    root = label_components(endpoints, len(nodes))
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch([nodes.take(leaves), nodes.take(root[leaves])], edges.schema)


def _contract_until_converged(edges: DataFrame) -> DataFrame:
    with ScratchDir(edges.sparkSession) as scratch:
        while True:
            edges = scratch.keep(_small_star(_large_star(edges)))
            if _is_star_forest(edges):
                return checkpoint_df(edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) as (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_min(
        _symmetrize_edges(edges),
        ["node"],
        "least",
        least("node", "neighbour"),
        salt_by=["neighbour"],
    )
    larger_neighbours = edges_with_min.filter("neighbour > node")
    return larger_neighbours.selectExpr("neighbour as high", "least as low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    edges_with_min = with_group_min(
        edges, ["high"], "least", col("low"), salt_by=["low"]
    )
    return edges_with_min.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 and bool_or(neighbour < node)").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
