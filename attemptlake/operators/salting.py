"""Salted group aggregates and lookup joins that spread skewed keys across tasks.

Each row is assigned a salt. Partial aggregates are computed per key and salt, merged per key, and
joined back to the rows on key and salt. Nothing is replicated across all salts: a small group
uses at most as many salts as it has rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Session config key for the maximum row count of a broadcast lookup. Never affects results.
BROADCAST_ROWS_CONF = "spark.attemptlake.broadcastRows"

# A group is spread over this many join keys per shuffle partition, up to a limit.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 65_536


def with_group_min(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    salt_by: Sequence[str],
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` over rows with the same non-null ``keys``.

    ``rivals`` supplies extra candidate values, a few per group, in columns ``keys`` and ``name``.
    """
    return _with_group_aggregate(F.min, df, keys, name, value, salt_by, rivals)


def with_group_sum(
    df: DataFrame, keys: Sequence[str], name: str, value: Column, salt_by: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over rows with the same non-null ``keys``."""
    return _with_group_aggregate(F.sum, df, keys, name, value, salt_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a table with few rows per key, looking up each key once per salt."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Broadcast a small ``lookup_df`` to avoid shuffling ``df``, or fall back to ``salted_join``.

    The lookup table must have narrow rows. It is counted unless ``table_rows`` is given, so it
    should already be materialized.
    """
    if (
        lookup_df.count() if table_rows is None else table_rows
    ) <= get_broadcast_row_limit(df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def get_broadcast_row_limit(df: DataFrame) -> int:
    """Return the maximum number of narrow rows to broadcast, from the session config of ``df``."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, "500000"))


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS)
    return df.withColumn("_salt", pmod(xxhash64(*salt_by), lit(num_salts)))


def _with_group_aggregate(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    salt_by: Sequence[str],
    extra_partials: DataFrame | None = None,
) -> DataFrame:
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(*keys, "_salt").agg(agg_func(value).alias(name))
    if extra_partials is not None:
        partials = partials.unionByName(extra_partials, allowMissingColumns=True)
    merged = partials.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(*keys))
    )
    return salted.join(merged, [*keys, "_salt"]).select(*df.columns, name)
