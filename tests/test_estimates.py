"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from attemptlake.operators import sketches
from attemptlake.queries import estimates
from attemptlake.queries.students import ATTEMPTS_TO_SOLVE_SQL
from attemptlake.sources.tables import read_attempts
from tests.support import model
from tests.support.compare import connect
from tests.support.datasets import read


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_five_percent(spark, data_dir):
    days = model.group_by_key(
        read(data_dir, "attempts"), lambda row: row["created_at"].date()
    )
    users = {day: {row["user_id"] for row in rows} for day, rows in days.items()}
    result = estimates.approx_active_users(spark, data_dir).collect()
    assert len(result) == ((max(days) - min(days)).days + 1 if days else 0)
    for day, attempt_cnt, *approx_counts in result:
        assert attempt_cnt == len(days.get(day, []))
        for estimate, window_days in zip(
            approx_counts, (1, 7, 30, 10_000), strict=True
        ):
            user_sets = [
                users[dt] for dt in users if day - timedelta(window_days) < dt <= day
            ]
            exact = len(set().union(*user_sets))
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_daily_sketches_estimate_users_for_date_range(spark, large_data):
    attempts_df = read_attempts(spark, large_data)
    october_df = sketches.daily_user_sketches(attempts_df).filter("month(dt) = 10")
    exact = (
        attempts_df.filter("month(created_at) = 10")
        .select("user_id")
        .distinct()
        .count()
    )
    assert sketches.estimate_users(october_df).first().est_users == pytest.approx(
        exact, rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""select block_id, list(seconds_to_solve order by seconds_to_solve)
              from ({ATTEMPTS_TO_SOLVE_SQL}) where solved_at is not null group by block_id"""
    exact = dict(connect(data_dir).sql(sql).fetchall())
    result = estimates.approx_solve_time_quantiles(spark, data_dir).collect()
    assert len(result) == len(exact)
    for block, count, *approx_quantiles in result:
        solve_times = exact[block]
        assert count == len(solve_times)
        assert approx_quantiles == sorted(approx_quantiles)
        for estimate, probability in zip(
            approx_quantiles, (0.5, 0.9, 0.99), strict=True
        ):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert solve_times[min_rank - 1] <= estimate <= solve_times[max_rank - 1]


def assert_heavy_hitters(result, attempts):
    exact = Counter(("user", row["user_id"]) for row in attempts)
    exact += Counter(
        ("block", block) for row in attempts if (block := row["lis_result_sourcedid"])
    )
    total = len(attempts)
    approx_counts = {
        (row.dimension, row.item): row.est_cnt
        for row in result
        if row.total_cnt == total
    }
    assert len(approx_counts) == len(result)
    assert {
        item for item, count in exact.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    for item, estimate in approx_counts.items():
        assert exact[item] >= 0.001 * total
        assert abs(estimate - exact[item]) <= 0.0005 * total


def test_heavy_hitters(spark, data_dir):
    result = estimates.approx_heavy_hitters(spark, data_dir).collect()
    assert_heavy_hitters(result, read(data_dir, "attempts"))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    attempts_df = spark.range(0, 400_000, 1, 5).selectExpr(
        "string(if(id % 500 < 90, id % 500, id)) as user_id",
        "string(if(id % 1100 < 200, id % 1100, null)) as lis_result_sourcedid",
    )
    result = sketches.heavy_hitters(attempts_df).collect()
    assert_heavy_hitters(result, attempts_df.toArrow().to_pylist())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(map(model.key_of, read(data_dir, "attempts")))
    staged_keys = {
        row["src_pos"]: model.key_of(row) for row in read(data_dir, "staged_attempts")
    }
    result = estimates.approx_stored_key_filter(spark, data_dir).collect()
    assert sorted(row.src_pos for row in result) == sorted(staged_keys)
    positives = {staged_keys[row.src_pos] for row in result if row.maybe_stored is True}
    negatives = {
        staged_keys[row.src_pos] for row in result if row.maybe_stored is False
    }
    assert positives ^ negatives == set(staged_keys.values())
    assert not negatives & stored_keys
    assert (
        len(positives - stored_keys)
        <= 0.01 * len(set(staged_keys.values()) - stored_keys) + 5
    )


def test_bloom_filter_uses_few_bytes_per_key(spark, large_data, lake):
    attempts_df = read_attempts(spark, large_data)
    lake.key_filter.write(sketches.build_bloom_filter(attempts_df))
    size_bytes = sum(
        file.stat().st_size for file in Path(lake.path("key_filter")).rglob("*.parquet")
    )
    assert size_bytes < 2.5 * attempts_df.count()

    unseen_keys_df = attempts_df.selectExpr(
        "user_id || '?' as user_id", "attempt_type", "created_at"
    )
    probed_df = sketches.probe_bloom_filter(unseen_keys_df, lake.key_filter.read())
    assert probed_df.selectExpr("avg(int(maybe_stored))").first()[0] < 0.01
