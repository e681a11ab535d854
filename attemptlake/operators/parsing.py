"""Helpers that keep the parsing of text, the costliest work per row, parallel and unrepeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Give every core a share of a scan that is too small to have a split for each.

    A large input has more splits than there are cores and is returned as it is, unshuffled.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, with ``columns`` shielded from the pushdown of later filters.

    A filter on a derived column is pushed down by copying the column's whole expression into it,
    which would parse each text many times. Filters on other columns still reach the scan.
    """
    others = [name for name in rows.columns if name not in columns]
    return rows.select(*others, inline(array(struct(*columns)))).select(*rows.columns)
