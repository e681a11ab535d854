"""First-write-wins deduplication: keep only the first row to arrive for each attempt key."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from attemptlake.functions import clock
from attemptlake.operators.calendar import with_day
from attemptlake.operators.salting import get_broadcast_row_limit, with_group_min
from attemptlake.schema import ATTEMPT_KEY, PASSBACK_FIELDS


def deduplicate_attempts(
    df: DataFrame, order: Sequence[str] = ("src_pos",)
) -> DataFrame:
    """Return the first row by ``order`` for each attempt key, preserving its values and nulls.

    Partial aggregation drops duplicates before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in (*ATTEMPT_KEY, *order)]
    return (
        df.groupBy(*ATTEMPT_KEY)
        .agg(F.min(struct(*order, *value_cols)).alias("_first"))
        .select(*ATTEMPT_KEY, "_first.*")
        .select(*df.columns)
    )


def new_attempts(
    df: DataFrame, stored: DataFrame, order: Sequence[str] = ("src_pos",)
) -> DataFrame:
    """Return the first row for each attempt key that is not already in ``stored``."""
    new_df = deduplicate_attempts(df, order).join(
        stored.select(*ATTEMPT_KEY), ATTEMPT_KEY, "anti"
    )
    return new_df.select(*df.columns)


def find_candidate_matches(
    df: DataFrame,
    read_days: Callable[[list[date]], DataFrame],
    keys: Sequence[str] = ATTEMPT_KEY,
) -> DataFrame:
    """Return the ``keys`` columns of stored rows that may match ``df``, allowing false positives.

    Only the days present in ``df`` are read. Late-arriving data spans many days with few rows each,
    so key hashes for the smallest days are broadcast, up to the row limit, to filter those days at
    the scan. Only days that hold a large share of a large batch shuffle all their stored keys.
    """
    df = with_day(df)
    sizes = sorted((count, day) for day, count in df.groupBy("dt").count().collect())
    num_small = bisect_right(
        list(accumulate(count for count, _ in sizes)), get_broadcast_row_limit(df)
    )
    small_days, large_days = (
        [day for _, day in part] for part in (sizes[:num_small], sizes[num_small:])
    )
    key_hashes = df.filter(clock.is_in_dates("dt", small_days)).select(
        xxhash64(*keys).alias("_wanted")
    )
    hash_matches = xxhash64(*keys) == col("_wanted")
    candidates = (
        read_days(small_days)
        .select(*keys)
        .join(broadcast(key_hashes), hash_matches, "semi")
    )
    return (
        candidates.union(read_days(large_days).select(*keys))
        if large_days
        else candidates
    )


def prune_to_matching_days(stored: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``stored`` to rows that can share a key with ``df``: the same days, however old.

    The broadcast is small (one row per day) and enables partition pruning. For unpartitioned
    tables, the filter on the earliest timestamp skips older files.
    """
    days = with_day(df).select("dt").distinct()
    recent = stored.filter(col("created_at") >= df.agg(F.min("created_at")).scalar())
    return with_day(recent).join(broadcast(days), "dt", "semi")


def with_retained_row(
    df: DataFrame,
    stored: DataFrame,
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``kept`` column describing the row that deduplication retains for each attempt key.

    It is a struct of ``is_new`` (false if the retained row is in ``stored``), that row's ``order``
    columns (null if it is in ``stored``) and its ``value_cols``.
    """
    incoming_struct = struct(lit(True).alias("is_new"), *order, *value_cols)
    null_order_cols = [
        lit(None).cast(df.schema[name].dataType).alias(name) for name in order
    ]
    stored_struct = struct(lit(False).alias("is_new"), *null_order_cols, *value_cols)
    existing = stored.select(*ATTEMPT_KEY, stored_struct.alias("kept"))
    return with_group_min(
        df, ATTEMPT_KEY, "kept", incoming_struct, salt_by=order, rivals=existing
    )


def conflicting_duplicates(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return staged duplicates whose verdict or passback values differ from the retained row."""
    compared = with_retained_row(
        staged,
        prune_to_matching_days(stored, staged),
        ["src_pos"],
        ["is_correct", *PASSBACK_FIELDS],
    )
    kept_passback = struct(*[col("kept")[name].alias(name) for name in PASSBACK_FIELDS])
    return compared.select(
        "src_pos",
        "user_id",
        "attempt_type",
        "created_at",
        when(col("kept.is_new"), "staged").otherwise("stored").alias("kept_from"),
        col("kept.is_correct").alias("kept_verdict"),
        col("is_correct").alias("lost_verdict"),
        (~kept_passback.eqNullSafe(struct(*PASSBACK_FIELDS))).alias("passback_differs"),
    ).filter("passback_differs or kept_verdict is distinct from lost_verdict")
