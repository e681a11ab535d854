"""Next-block recommendations based on what other students attempted after the same blocks.

Each block has a ranking of the blocks that students started soon after it. A student's candidates
come from the rankings of their most recent blocks and, with a lower weight, from the popularity
ranking. A block's score is its maximum across those rankings. For a student who has attempted n
blocks, the first n + 5 entries of each ranking are therefore enough for an exact top five, which
avoids a cross join of students with the whole catalogue. Ties are broken by a hash of the block id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from attemptlake.operators.blocks import attempts_with_block
from attemptlake.operators.salting import salted_join
from attemptlake.workspace import checkpoint_df

# Sentinel context for the popularity ranking; it cannot collide with a valid block id.
_POPULARITY_CONTEXT = ""
_POPULARITY_WEIGHT = 0.01

# Rankings are joined in pages of this many entries.
_PAGE_SIZE = 8
# Number of leading hash bits used to split tied blocks in a ranking into slices.
_SLICE_BITS = 8


def recommend_blocks(
    history: DataFrame, top_n: int = 5, context_blocks: int = 3, steps_ahead: int = 5
) -> DataFrame:
    """Return each student's ``top_n`` highest-scoring unattempted blocks from ``history``."""
    visits = checkpoint_df(
        attempts_with_block(history)
        .groupBy("user_id", "block_id")
        .agg(F.min("created_at").alias("first_at"))
    )
    last_page = f"(tried_cnt + {top_n - 1}) div {_PAGE_SIZE}"
    required_pages = _user_contexts(visits, context_blocks).withColumn(
        "page", explode(expr(f"sequence(0, {last_page})"))
    )
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), *_tiebreakers())
    return (
        salted_join(
            required_pages,
            _next_block_rankings(visits, steps_ahead),
            ["context", "page"],
            ["user_id"],
        )
        .select("user_id", "weight", inline("entries"))
        .groupBy("user_id", "block_id")
        .agg(expr("max(weight * share) as score"))
        .join(visits, ["user_id", "block_id"], "anti")
        .select(
            "user_id",
            row_number().over(score_window).alias("sort_rank"),
            "block_id",
            "score",
        )
        .filter(col("sort_rank") <= top_n)
    )


def _next_block_rankings(visits: DataFrame, steps_ahead: int) -> DataFrame:
    """Return a paginated ranking of the blocks following each ``context``, with their ``share``."""
    visit_window = Window.partitionBy("user_id").orderBy("first_at", "block_id")
    previous_blocks = [
        lag("block_id", offset).over(visit_window)
        for offset in range(1, steps_ahead + 1)
    ]
    successor_counts = (
        visits.withColumn("contexts", array(lit(_POPULARITY_CONTEXT), *previous_blocks))
        .select("block_id", explode("contexts").alias("context"))
        .filter("context is not null")
        .groupBy("context", "block_id")
        .count()
    )
    pages = rank_blocks(successor_counts).groupBy(
        "context", expr(f"(place - 1) div {_PAGE_SIZE} as page")
    )
    return pages.agg(collect_list(struct("block_id", "share")).alias("entries"))


def rank_blocks(successor_counts: DataFrame) -> DataFrame:
    """Rank blocks per ``context`` by descending ``count``; return 1-based ``place`` and ``share``.

    The popularity ranking covers the whole catalogue, so this avoids sorting a full ranking in one
    task. Blocks are ranked within slices of equal count, then offset by the cumulative slice sizes.
    """
    sliced = successor_counts.withColumn(
        "slice", shiftright(_tiebreakers()[0], 64 - _SLICE_BITS)
    )
    slice_keys = ["context", "count", "slice"]
    context_window = Window.partitionBy("context")
    cumulative_window = context_window.orderBy(desc("count"), "slice")
    slice_sizes = sliced.groupBy(*slice_keys).agg(count("*").alias("size"))
    slice_offsets = slice_sizes.select(
        *slice_keys,
        (F.sum("size").over(cumulative_window) - col("size")).alias("start"),
        F.sum(col("size") * col("count")).over(context_window).alias("total"),
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*_tiebreakers())
    )
    return sliced.join(slice_offsets, slice_keys).select(
        "context",
        "block_id",
        (col("start") + rank_in_slice).alias("place"),
        (col("count") / col("total")).alias("share"),
    )


def _tiebreakers() -> list[Column]:
    return [xxhash64("block_id"), col("block_id")]


def _user_contexts(visits: DataFrame, context_blocks: int) -> DataFrame:
    """Return each student's ranking contexts, with a ``weight`` that decays for older visits."""
    user_window = Window.partitionBy("user_id")
    recency_rank = row_number().over(user_window.orderBy(desc("first_at"), "block_id"))
    weights = f"""
        case when age = 1 then map(block_id, 1d, '{_POPULARITY_CONTEXT}', {_POPULARITY_WEIGHT}d)
             else map(block_id, 1 / sqrt(age)) end"""
    return (
        visits.withColumns(
            {"age": recency_rank, "tried_cnt": count("*").over(user_window)}
        )
        .filter(col("age") <= context_blocks)
        .select(
            "user_id", "tried_cnt", explode(expr(weights)).alias("context", "weight")
        )
    )
