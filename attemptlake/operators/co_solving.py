"""Find students who repeatedly solve the same blocks at the same time, a sign of shared solutions.

A *cell* is a per-block time bucket twice as wide as the time tolerance, so a solution only has to
probe its own cell and the nearer adjacent one. In a hot cell, such as an exam task, most matches
are coincidental. Three optimizations limit the resulting join blow-up without changing the result:

* A pair needs several blocks in common, so it is still found if each student's few hottest
  solutions are *deferred* from the search. They are joined afterwards, for candidate pairs only.
* The remaining hot solutions are paired into composite blocking keys, which rarely match by chance.
  A student with too many hot solutions to pair up uses single-solution keys instead, and is the
  probe side against students who use composite keys.
* Keys that are still skewed are salted into *tiles* that are joined in parallel.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.operators.blocks import attempts_with_block
from attemptlake.operators.components import connected_components
from attemptlake.operators.salting import broadcast_or_salted_join, with_group_sum
from attemptlake.workspace import ScratchDir, checkpoint_df

_CELL_KEY = ["block_id", "cell"]
# The probe-side student and the matched student.
_PAIR_KEY = ["user_a", "user_b"]
# Composite blocking key of two solutions; a single-solution key repeats the same one twice.
_CANDIDATE_JOIN_KEY = ["block_1", "cell_1", "block_2", "cell_2"]


def co_solving_pairs(
    attempts: DataFrame,
    within: timedelta = clock.MINUTE,
    min_blocks: int = 4,
    crowd_size: int = 16,
    most_in_twos: int = 64,
    tile_size: int = 256,
) -> DataFrame:
    """Find student pairs who first solved at least ``min_blocks`` blocks at most ``within`` apart.

    A cell with more than ``crowd_size`` solutions is hot, a student with up to ``most_in_twos``
    solutions in or next to hot cells uses composite keys, and a tile holds about ``tile_size``
    students. These three parameters affect only how the work is distributed, never the result.
    """
    with ScratchDir(attempts.sparkSession) as scratch:
        solutions = _first_solutions(
            attempts, within, min_blocks, crowd_size, most_in_twos, scratch
        )
        candidates = checkpoint_df(
            _search(solutions, within, min_blocks, tile_size, scratch)
        )
    ordered_pair_expr = """
        if(user_a < user_b,
           struct(user_a, user_b, together_cnt, a_first_cnt, solved_a, solved_b),
           struct(user_b as user_a, user_a as user_b, together_cnt, b_first_cnt as a_first_cnt,
                  solved_b as solved_a, solved_a as solved_b)) as pair"""
    pairs = _add_deferred_solutions(candidates, solutions, within).filter(
        col("together_cnt") >= min_blocks
    )
    return pairs.selectExpr(ordered_pair_expr).select("pair.*")


def co_solving_groups(pairs: DataFrame) -> DataFrame:
    """Group the students from ``co_solving_pairs`` into connected components."""
    edges = checkpoint_df(pairs.select(*_PAIR_KEY))
    degrees = (
        edges.select(explode(array(*_PAIR_KEY)).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("link_cnt"))
    )
    members = connected_components(edges, *_PAIR_KEY).toDF("user_id", "group_id")
    with_group_size = with_group_sum(
        members, ["group_id"], "group_size", lit(1), salt_by=["user_id"]
    )
    return with_group_size.join(degrees, "user_id")


def _first_solutions(
    attempts: DataFrame,
    within: timedelta,
    min_blocks: int,
    crowd_size: int,
    most_in_twos: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return first solutions with their cell, ``rank`` by hot-cell size, and search strategy flags.

    Each window partition has one row per block that the student solved.
    """
    first_solutions = checkpoint_df(
        attempts_with_block(attempts)
        .filter(attempt.is_solution())
        .groupBy("user_id", "block_id")
        .agg(F.min("created_at").alias("solved_at"))
        .withColumn("cell", clock.slot(col("solved_at"), 2 * within))
    )
    # ``crowd`` is the size of a hot cell, 0 for cells adjacent to one, and null elsewhere.
    hot_cells = scratch.keep(
        first_solutions.groupBy(*_CELL_KEY)
        .count()
        .filter(col("count") > crowd_size)
        .withColumn("side", explode(lit([-1, 0, 1])))
        .groupBy("block_id", expr("cell + side as cell"))
        .agg(expr("max(if(side = 0, count, 0)) as crowd"))
    )
    user_window = Window.partitionBy("user_id")
    ranked = broadcast_or_salted_join(
        first_solutions, hot_cells, _CELL_KEY, ["user_id"], "left"
    ).withColumns(
        {
            "rank": row_number().over(user_window.orderBy(desc("crowd"), "block_id")),
            "in_twos": (count("crowd").over(user_window) <= most_in_twos)
            & lit(min_blocks > 1),
            "solved_cnt": count("*").over(user_window),
        }
    )
    is_deferred = expr(f"zeroifnull(crowd) > 0 and (in_twos or rank < {min_blocks})")
    return checkpoint_df(
        ranked.filter(col("solved_cnt") >= min_blocks)
        .withColumn("is_held", is_deferred)
        .withColumn("held_cnt", count_if("is_held").over(user_window))
    )


def _select_with_suffixes(solutions: DataFrame, *suffixes: int) -> DataFrame:
    source_cols = {
        "block": "block_id",
        "cell": "cell",
        "at": "solved_at",
        "rank": "rank",
    }
    suffixed_cols = [
        f"{source} as {name}_{suffix}"
        for suffix in suffixes
        for name, source in source_cols.items()
    ]
    user_cols = ["in_twos", "solved_cnt", "held_cnt"] if 1 in suffixes else []
    return solutions.selectExpr("user_id", *user_cols, *suffixed_cols)


def _build_blocking_keys(
    single_solutions: DataFrame, in_twos: DataFrame, condition: str = "true"
) -> DataFrame:
    composite_keys = _select_with_suffixes(in_twos, 1).join(
        _select_with_suffixes(in_twos, 2), "user_id"
    )
    return _select_with_suffixes(single_solutions, 1, 2).unionByName(
        composite_keys.filter(f"block_1 < block_2 and {condition}")
    )


def _meetings(
    solutions: DataFrame,
    within: timedelta,
    min_blocks: int,
    tile_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Match solutions between students on single-solution and composite blocking keys.

    If all of a pair's common solutions are deferred, the two in the smallest cells are probed as a
    composite key.
    """
    probes = _build_blocking_keys(
        solutions.filter("not is_held"),
        solutions.filter(f"is_held and in_twos and rank >= {min_blocks - 1}"),
        f"greatest(rank_1, rank_2) >= {min_blocks}",
    )
    for suffix in (1, 2):
        cell = col(f"cell_{suffix}")
        overlaps_next_cell = (
            clock.slot(col(f"at_{suffix}") + clock.interval(within), 2 * within) > cell
        )
        adjacent_cell = cell + when(overlaps_next_cell, 1).otherwise(-1)
        probes = probes.withColumn(
            f"cell_{suffix}", explode(array(cell, adjacent_cell))
        )
    probes = probes.filter("block_1 != block_2 or cell_1 = cell_2")
    targets = _build_blocking_keys(
        solutions, solutions.filter("in_twos and crowd is not null")
    )

    # A blocking key has no more rows than its cells, so only the largest cells need counting.
    large_cell_solutions = solutions.filter(col("crowd") > tile_size)
    tile_cnt = ceil(count("*") / tile_size).alias("tiles")
    tiles_per_key = (
        _build_blocking_keys(
            large_cell_solutions, large_cell_solutions.filter("in_twos")
        )
        .groupBy(*_CANDIDATE_JOIN_KEY)
        .agg(tile_cnt)
    )
    skewed_keys = scratch.keep(tiles_per_key.filter("tiles > 1"))
    skewed_key_cnt = skewed_keys.count()

    def salt_join_side(df: DataFrame, side: str, tile_expr: str) -> DataFrame:
        payload_expr = (
            f"struct(in_twos, user_id, solved_cnt, held_cnt, at_1, at_2) as {side}"
        )
        tiled = broadcast_or_salted_join(
            df, skewed_keys, _CANDIDATE_JOIN_KEY, ["user_id"], "left", skewed_key_cnt
        )
        return tiled.selectExpr(
            *_CANDIDATE_JOIN_KEY, f"{tile_expr} as tile", payload_expr
        )

    replicated_probes = salt_join_side(
        probes, "a", "explode(sequence(0, ifnull(tiles, 1) - 1))"
    )
    salted_targets = salt_join_side(
        targets, "b", "pmod(xxhash64(user_id), ifnull(tiles, 1))"
    )
    return (
        replicated_probes.join(salted_targets, [*_CANDIDATE_JOIN_KEY, "tile"])
        .filter("(a.in_twos, a.user_id) < (b.in_twos, b.user_id)")
        .filter(
            _are_within_interval("a.at_1", "b.at_1", within)
            & _are_within_interval("a.at_2", "b.at_2", within)
        )
    )


def _search(
    solutions: DataFrame,
    within: timedelta,
    min_blocks: int,
    tile_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return pairs that can still reach ``min_blocks``, with their single-solution match counts."""
    matches = _meetings(solutions, within, min_blocks, tile_size, scratch).selectExpr(
        *[f"{side}.user_id as user_{side}" for side in "ab"],
        *[f"{side}.solved_cnt as solved_{side}" for side in "ab"],
        *[f"if(block_1 = block_2, {side}.at_1, null) as at_{side}" for side in "ab"],
        "a.held_cnt",
    )
    pair_counts = matches.groupBy(*_PAIR_KEY, "solved_a", "solved_b", "held_cnt").agg(
        *_pair_count_aggregates()
    )
    return pair_counts.filter(expr("together_cnt + held_cnt") >= min_blocks).drop(
        "held_cnt"
    )


def _add_deferred_solutions(
    candidates: DataFrame, solutions: DataFrame, within: timedelta
) -> DataFrame:
    """Add matches on the probe-side student's deferred solutions to each candidate's counts."""
    deferred = solutions.filter("is_held").selectExpr(
        "user_id user_a", "block_id", "solved_at at_a"
    )
    targets = solutions.selectExpr("user_id user_b", "block_id", "solved_at at_b")
    pair_cols = [*_PAIR_KEY, "solved_a", "solved_b"]
    deferred_counts = (
        candidates.select(*pair_cols)
        .join(deferred, "user_a")
        .join(targets, ["user_b", "block_id"])
        .filter(_are_within_interval("at_a", "at_b", within))
        .groupBy(*pair_cols)
        .agg(*_pair_count_aggregates())
    )
    sums = [
        F.sum(name).alias(name) for name in candidates.columns if name not in pair_cols
    ]
    return candidates.unionByName(deferred_counts).groupBy(*pair_cols).agg(*sums)


def _are_within_interval(one: str, other: str, within: timedelta) -> Column:
    return F.abs(col(one) - col(other)) <= clock.interval(within)


def _pair_count_aggregates() -> list[Column]:
    return [
        count("at_a").alias("together_cnt"),
        expr("count_if(at_a < at_b) as a_first_cnt"),
        expr("count_if(at_b < at_a) as b_first_cnt"),
    ]
