"""Sharding that preserves the source distribution, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row of rank ``r`` out of ``n``
gets the fractional position ``(r + phase) / n``. Sorting all rows by this fraction spreads each
source evenly over one global order, which is split into equal shards. Any contiguous range of a
shard also follows the source distribution. Each source has its own pseudorandom phase; otherwise
all very small sources would cluster in the middle.

No window runs over all rows of a source. Both rankings are computed within narrow range buckets
(slices) of the sort key, and only the row counts are accumulated across slices. All processing
stays in the JVM, and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from attemptlake.llm.columns import passthrough_struct

_SLICES_PER_PARTITION = 16
_PHASES = 1 << 20


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's gapless zero-based index in its shard.

    Shard row counts differ by at most one. The result depends only on ``key``, ``source_col`` and
    ``seed``, not on the input partitioning. A null source is treated as a separate source. Rows
    with duplicate or null keys are all retained and get consecutive ranks. Empty input gives empty
    output. Other columns pass through; existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (_SLICES_PER_PARTITION * num_partitions).bit_length()

    hashed_df = df.select(
        passthrough_struct(df, "shard", "slot"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col(source_col).alias("name")).alias("source"),
        col(key).alias("key"),
        xxhash64(lit(seed), key).alias("draw"),
    ).withColumn("slice", shiftright("draw", 64 - slice_bits))
    ranked_df = _ranked(hashed_df, ["source"], ["draw", "key"])

    phase = (pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) + 0.5) / _PHASES
    positions_df = ranked_df.select(
        "row", "source", ((col("rank") + phase) / col("total")).alias("fraction")
    ).withColumn("slice", floor(col("fraction") * (1 << slice_bits)))
    interleaved_df = _ranked(positions_df, [], ["fraction", "source"])

    return interleaved_df.withColumn(
        "shard", expr(f"rank * {num_shards} div total")
    ).select(
        "row.*",
        col("shard").cast("int"),
        expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}").alias(
            "slot"
        ),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned as ``shard=i/part=j``, each file sorted by slot.

    Reading a shard's parts in sequence yields its rows in order, and no single task has to write
    an entire shard.
    """
    if "part" in map(str.lower, sharded_df.columns):
        raise ValueError("the column name 'part' is needed for the folders")
    parts_df = sharded_df.withColumn("part", expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _ranked(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the group's ``total`` row count.

    The ``slice`` column must be non-decreasing when a group is sorted by ``order``.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_counts_df = df.groupBy(*group_cols, "slice").count()
    offsets_df = slice_counts_df.select(
        *group_cols,
        "slice",
        zeroifnull(F.sum("count").over(preceding_window)).alias("start"),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy(*order)
    )
    return df.join(offsets_df, [*group_cols, "slice"]).withColumn(
        "rank", col("start") + rank_in_slice - 1
    )
