"""Skew-resistant window operations that avoid processing a whole group in one task.

A plain window sends all rows for a key to one task, and one demo account can hold a third of a
table. Here each group is split into *slices*: contiguous ranges of its sort order, such as hours.
Slices are processed in parallel, then stitched together using only a few rows from each.
Stored attempts are unique by time and type, so a slice's width also bounds its row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    size,
    zeroifnull,
)

from attemptlake.functions import clock
from attemptlake.workspace import checkpoint_df

# Session config key for the time slice width. Affects task size only, never results.
SLICE_SECONDS_CONF = "spark.attemptlake.sliceSeconds"

# monotonically_increasing_id stores the row offset in this many low bits, below the partition ID.
_PARTITION_ID_SHIFT = 33


def slice_width(df: DataFrame) -> timedelta:
    """Return the configured time slice width, which defaults to one hour."""
    return timedelta(
        seconds=float(df.sparkSession.conf.get(SLICE_SECONDS_CONF, "3600"))
    )


def time_slice(attempts: DataFrame) -> Column:
    """Return the time slice ID of each attempt, based on ``created_at``."""
    return clock.slot(col("created_at"), slice_width(attempts))


def quantile_boundaries(df: DataFrame, value: Column, num_slices: int) -> list[int]:
    """Return sorted boundaries that split an integer column into about ``num_slices`` quantiles."""
    fractions = [i / num_slices for i in range(1, num_slices)]
    if not fractions:
        return []
    boundaries = df.agg(
        percentile_approx(value, fractions, max(100, 4 * num_slices))
    ).first()[0]
    return sorted(set(boundaries or []))


def slice_by_boundaries(value: Column, boundaries: Sequence[int]) -> Column:
    """Return the slice ID for an integer of any distribution: the number of boundaries below it."""
    return size(
        F.filter(_bigint_array_literal(boundaries), lambda boundary: boundary < value)
    )


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add a lag column for each ``name: (column, offset)`` entry in ``lags``.

    Equivalent to ``lag`` over a window partitioned by ``keys``. ``order`` must have no ties within
    a group, and ``slices`` must be non-decreasing in that order.
    """
    max_offset = max(offset for _, offset in lags.values())
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lag(column, offset).over(window)
            for name, (column, offset) in lags.items()
        }

    flagged = df.withColumn("_slice", slices).withColumns(
        {
            "_is_head": lag("_slice", max_offset).over(slice_window).isNull(),
            "_is_tail": lead("_slice", max_offset).over(slice_window).isNull(),
            **build_lags(slice_window),
        }
    )
    # Lags for a slice's first rows only reference rows at the head or tail of a slice.
    heads = (
        flagged.filter("_is_head or _is_tail")
        .withColumns(build_lags(group_window))
        .filter("_is_head")
    )
    return (
        flagged.filter("not _is_head")
        .unionByName(heads)
        .drop("_slice", "_is_head", "_is_tail")
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slices: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum per group for each ``name: value`` entry in ``sums``.

    ``order`` is an integer column. Tied rows exclude each other, and an empty sum is 0.
    ``keys`` must not be null, and the ``slices`` column must be non-decreasing in ``order``.
    """
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(slices)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, slices)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        df.groupBy(*keys, slices)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .withColumns({name: F.sum(name).over(preceding_slices) for name in sums})
    )
    prefix_sums = [
        (zeroifnull(name) + zeroifnull(F.sum(value).over(preceding_rows))).alias(name)
        for name, value in sums.items()
    ]
    return df.join(slice_offsets, [*keys, slices]).select(*df.columns, *prefix_sums)


def assign_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    first: int,
    count_by: Column | None = None,
) -> tuple[DataFrame, Counter]:
    """Number rows consecutively by ``order`` and count them by the low-cardinality ``count_by``.

    Rows are range-partitioned and checkpointed, so the numbering is stable after executor loss.
    Only per-partition counts are collected to the driver.
    """
    sorted_df = checkpoint_df(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition = shiftright(name, _PARTITION_ID_SHIFT).cast("int")
    label = lit(None) if count_by is None else count_by
    sizes, value_counts = Counter(), Counter()
    for partition_id, value, count in (
        sorted_df.groupBy(partition, label.alias("value")).count().collect()
    ):
        sizes[partition_id] += count
        value_counts[value] += count
    offsets = accumulate(
        (sizes[i] for i in range(max(sizes, default=0))), initial=first
    )
    row_number = get(_bigint_array_literal(offsets), partition) + col(name) % (
        1 << _PARTITION_ID_SHIFT
    )
    return sorted_df.withColumn(name, row_number), value_counts


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) as array<bigint>)"
    )
