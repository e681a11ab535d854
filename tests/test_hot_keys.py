"""Tests that skew-safe operators match standard window functions and all-pairs searches."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lag,
    row_number,
    xxhash64,
    zeroifnull,
)

from attemptlake.models import recommend
from attemptlake.operators import co_solving, ordered, salting
from attemptlake.operators.co_solving import co_solving_pairs
from attemptlake.operators.components import connected_components
from attemptlake.queries.students import CO_SOLVING_PAIRS_SQL
from attemptlake.session import create_isolated_session
from attemptlake.sources.tables import read_attempts
from tests.support import datasets
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.datasets import at, make_attempt, make_df


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows share one key and some values are null."""
    return spark.range(-300, 300).selectExpr(
        "id",
        "if(id % 2 = 0, 0, pmod(hash(id), 40)) as key",
        "nullif(pmod(hash(id, 1), 5), 0) as value",
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_lags_match_window_lag_across_slices(rows, slice_width):
    slice_col = floor(col("id") / slice_width)
    lagged_df = ordered.with_lags(
        rows, ["key"], ["id"], slice_col, {"a": ("value", 1), "b": ("id", 3)}
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.select("*", lag("value").over(window), lag("id", 3).over(window))
    assert_rows(lagged_df, expected_df.collect())


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_prefix_sums_exclude_ties(rows, slice_width):
    rows = rows.selectExpr(
        "*", "floor(id / 5) as step", f"floor(step / {slice_width}) as slice"
    )
    summed_df = ordered.with_prefix_sums(
        rows, ["key"], "step", "slice", {"total": col("value")}
    )
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    assert_rows(
        summed_df, rows.select("*", zeroifnull(F.sum("value").over(window))).collect()
    )


def test_salted_aggregates_match_window_aggregates(rows):
    with_min_df = salting.with_group_min(rows, ["key"], "least", col("value"), ["id"])
    result_df = salting.with_group_sum(
        with_min_df, ["key"], "total", col("value"), ["id"]
    )
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "*", F.min("value").over(window), F.sum("value").over(window)
    )
    assert_rows(result_df, expected_df.collect())


def test_sliced_ranking_matches_window_ranking(rows):
    transitions_df = rows.selectExpr(
        "key context", "string(id) block_id", "ifnull(value, 900) count"
    )
    window = Window.partitionBy("context")
    rank = row_number().over(window.orderBy(desc("count"), xxhash64("block_id")))
    share = col("count") / F.sum("count").over(window)
    expected_df = transitions_df.select("context", "block_id", rank, share)
    assert_rows(recommend.rank_blocks(transitions_df), expected_df.collect())


def test_salted_join_matches_inner_join(spark, rows):
    lookup_df = spark.range(60).selectExpr("id % 30 as key", "id as found")
    joined_df = salting.salted_join(rows, lookup_df, ["key"], salt_by=["id"])
    assert_rows(joined_df, rows.join(lookup_df, "key").collect())


def test_quantile_slices_are_balanced_for_skewed_positions(rows):
    position = expr("id * id * id * id * id * id * id")
    boundaries = ordered.quantile_boundaries(rows, position, 6)
    sizes = (
        rows.groupBy(ordered.slice_by_boundaries(position, boundaries))
        .count()
        .collect()
    )
    assert len(sizes) == 6
    assert all(80 <= size <= 120 for _, size in sizes)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    shuffled_df = session.range(5000).repartition(5).selectExpr("id", "id % 3 as batch")
    numbered_df, batch_counts = ordered.assign_row_numbers(
        shuffled_df, ["batch", "id"], "no", 2**40, col("batch")
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted((value % 3, value) for value in range(5000))
    expected = [
        (value, batch, row_num)
        for row_num, (batch, value) in enumerate(sorted_rows, 2**40)
    ]
    assert_rows(numbered_df, expected)
    assert batch_counts == Counter(batch for batch, _ in sorted_rows)


@pytest.mark.parametrize("links_per_task", [1, 50, 10_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, links_per_task
):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*pairwise(chain), *[(999, spoke) for spoke in range(300, 400)]]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(300, 400), 999], 300)
    expected |= dict.fromkeys(range(500, 503), 500)
    assert_rows(
        connected_components(edges_df, "a", "b", links_per_task), expected.items()
    )


@pytest.mark.parametrize(
    ("crowd_size", "most_in_twos", "tile_size"),
    [(1, 64, 1), (12, 5, 12), (1, 0, 12), (1000, 64, 1000)],
)
def test_skew_options_do_not_change_co_solving_pairs(
    spark, tmp_path, crowd_size, most_in_twos, tile_size
):
    rng = random.Random(5)
    solutions = [
        make_attempt(
            f"u{user}", at("2025-10-01") + offset, verdict=True, block=f"b{block}"
        )
        for user in range(60)
        for block in rng.sample(range(8), rng.randint(3, 8))
        for offset in [timedelta(seconds=20 * rng.randrange(4 + 6 * block))]
    ]
    data_dir = datasets.write(tmp_path, attempts=datasets.stored(solutions))
    skew_options = {
        "crowd_size": crowd_size,
        "most_in_twos": most_in_twos,
        "tile_size": tile_size,
    }
    pairs_df = co_solving_pairs(read_attempts(spark, data_dir), **skew_options)
    assert_matches_sql(pairs_df, CO_SOLVING_PAIRS_SQL, data_dir)
    assert pairs_df.count() > 10


def test_six_task_exam_generates_few_candidate_pairs(spark, tmp_path, monkeypatch):
    """Of the 2 million user pairs, about 365,000 co-solve at least one task and 30,000 co-solve two."""
    rng, start = random.Random(6), at("2025-10-01")
    solutions = [
        make_attempt(
            str(user),
            start + timedelta(hours=task + rng.random()),
            "submit",
            True,
            str(task),
        )
        for user in range(2000)
        for task in range(6)
    ]
    data_dir = datasets.write(tmp_path, attempts=datasets.stored(solutions))
    find_candidates = co_solving._meetings
    candidate_counts = []

    def spy_on_candidates(*args):
        candidate_counts.append((candidates_df := find_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(co_solving, "_meetings", spy_on_candidates)
    pairs_df = co_solving_pairs(read_attempts(spark, data_dir))
    assert_matches_sql(pairs_df, CO_SOLVING_PAIRS_SQL, data_dir)
    assert 10 < pairs_df.count() < candidate_counts[0] < 15_000


def test_three_tasks_solved_simultaneously_by_all_users_yield_no_pairs(spark):
    """Each student's unique fourth task rules out every pair, avoiding billions of candidate rows."""
    attempts_df = spark.range(200_000).selectExpr(
        "string(id div 4) as user_id",
        "string(if(id % 4 = 3, id, id % 4)) as lis_result_sourcedid",
        "'submit' as attempt_type",
        "true as is_correct",
        "timestamp_ntz '2025-10-01 09:00:00' as created_at",
    )
    assert co_solving_pairs(attempts_df).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [59, 60])
def test_lookup_join_broadcasts_only_within_row_limit(spark, how, limit, capsys):
    session = create_isolated_session(spark, {salting.BROADCAST_ROWS_CONF: str(limit)})
    df = session.range(200).selectExpr("nullif(id % 40, 7) as key", "id")
    lookup_df = session.range(60).selectExpr("id % 30 as key", "id as found")
    joined_df = salting.broadcast_or_salted_join(df, lookup_df, ["key"], ["id"], how)
    assert_rows(joined_df, df.join(lookup_df, "key", how).collect())
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == (limit < 60)
