"""Tiled pairwise comparison within groups that are too large for a single task.

Each group is hash-partitioned into blocks of bounded size, and a *tile* is a pair of blocks
processed by one task. Any two members are compared in the tile of their blocks. Tasks emit results
per member, so pairs are never materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    transform,
    xxhash64,
)


def assign_block(
    member_col: str, num_blocks: Column, seed: Column | None = None
) -> Column:
    """Hash a member to one of ``num_blocks`` blocks, independently for each value of ``seed``."""
    return pmod(xxhash64(lit(0) if seed is None else seed, member_col), num_blocks)


def explode_tiles(block: Column, num_blocks: Column) -> Column:
    """Explode to one row per tile pairing ``block`` with one of the first ``num_blocks`` blocks."""

    def encode_tile_id(other_block: Column) -> Column:
        return shiftleft(least(block, other_block).cast("long"), 32) + greatest(
            block, other_block
        )

    return explode(transform(sequence(lit(0), num_blocks - 1), encode_tile_id))


def tile_to_blocks(tile_id: int) -> tuple[int, int]:
    """Decode a tile id into its lower and higher block ids, which are equal for a diagonal tile."""
    return divmod(tile_id, 1 << 32)
