"""Approximate aggregations and membership tests using compact, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from attemptlake.functions import attempt
from attemptlake.operators.calendar import fill_missing_days, with_day
from attemptlake.operators.engagement import TRAILING_DAYS
from attemptlake.operators.students import attempts_to_solve
from attemptlake.schema import ATTEMPT_KEY

USER_SKETCH_SCHEMA = "dt date, attempt_cnt bigint, users binary"
BLOOM_FILTER_SCHEMA = (
    "dt date, page_cnt bigint, page bigint, words map<smallint, bigint>"
)

# A HyperLogLog of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_LOG_REGISTERS = 14

# Bloom filter sizing: about two bytes per key, with a false positive rate under 1%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORDS_PER_PAGE = 32

# Number of intermediate groups in the two-stage merge of frequent-item sketches.
_MERGE_GROUPS = 512


def daily_user_sketches(attempts: DataFrame) -> DataFrame:
    """Return one row per day with the exact attempt count and a mergeable HLL sketch of users."""
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _LOG_REGISTERS).alias("users")
    return (
        with_day(attempts)
        .groupBy("dt")
        .agg(count("*").alias("attempt_cnt"), user_sketch)
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Return a single row with the estimated distinct user count across all given days."""
    return sketches.agg(hll_sketch_estimate(hll_union_agg("users")).alias("est_users"))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day, trailing 30-day and cumulative distinct users per day."""
    frame_starts = {f"est_{name}": 1 - days for name, days in TRAILING_DAYS.items()}
    frame_starts["est_to_date"] = Window.unboundedPreceding
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("users").over(
                Window.orderBy("dt").rowsBetween(frame_start, 0)
            )
        ).alias(name)
        for name, frame_start in frame_starts.items()
    ]
    return fill_missing_days(sketches).select("dt", "attempt_cnt", *estimates)


def solve_time_quantiles(attempts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the seconds needed to solve each block."""
    percentiles = [50, 90, 99]
    quantiles = percentile_approx(
        "seconds_to_solve",
        [pct / 100 for pct in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        attempts_to_solve(attempts)
        .filter("solved_at is not null")
        .groupBy("block_id")
        .agg(
            count("*").alias("solver_cnt"),
            *[
                quantiles[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def heavy_hitters(attempts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the users and blocks with at least ``min_share`` of all attempts, in a single pass.

    Items below half that share are never reported, and the count error is under a quarter of it.
    Only sketches are shuffled, and their size depends on ``min_share`` alone.
    """
    # A sketch with m counters has a maximum error of 3.5 / m of the total row count.
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    dimensions = {"user": col("user_id"), "block": attempt.block()}
    partials = attempts.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        count("*").alias("total_cnt"),
        *[
            call_function("approx_top_k_accumulate", column, lit(num_counters)).alias(
                name
            )
            for name, column in dimensions.items()
        ],
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail to merge.
    merged = partials.groupBy(lit("all")).agg(
        F.sum("total_cnt").alias("total_cnt"),
        *[
            expr(f"approx_top_k_combine(`{name}`, {num_counters}) as `{name}`")
            for name in dimensions
        ],
    )
    return (
        merged.unpivot("total_cnt", list(dimensions), "dimension", "sketch")
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(
            col("item").isNotNull()
            & (col("count") >= 0.75 * min_share * col("total_cnt"))
        )
        .selectExpr("dimension", "item", "count as est_cnt", "total_cnt")
    )


def build_bloom_filter(attempts: DataFrame) -> DataFrame:
    """Build a Bloom filter of attempt keys, stored as a table of small pages.

    Each day has its own pages, in proportion to its row count. The filter therefore scales with
    the table, can be rebuilt per day, and never has to fit on one machine.
    """
    dated_df = with_day(attempts)
    page_cnt = ceil(count("*") / (_KEYS_PER_WORD * _WORDS_PER_PAGE))
    return (
        _with_bloom_positions(
            dated_df, dated_df.groupBy("dt").agg(page_cnt.alias("page_cnt"))
        )
        .select("dt", "page_cnt", "page", "word", "bits")
        .repartition("dt", "page")
        .groupBy("dt", "page_cnt", "page", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("dt", "page_cnt", "page")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) as words"
            )
        )
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``, which is false only if the row's attempt key is definitely new.

    The lookup is a plain join, so adaptive query execution can split partitions skewed by hot keys.
    """
    probes = _with_bloom_positions(
        with_day(df), bloom_filter.select("dt", "page_cnt").distinct()
    )
    return probes.join(bloom_filter.drop("page_cnt"), ["dt", "page"], "left").select(
        *df.columns, expr("(words[word] & bits) <=> bits as maybe_stored")
    )


def _with_bloom_positions(df: DataFrame, pages_per_day: DataFrame) -> DataFrame:
    """Add each key's page, word index and bitmask. Only one row per day is broadcast."""
    key_sql = ", ".join(ATTEMPT_KEY)
    page_hash = f"xxhash64({key_sql})"
    bit_hash = f"xxhash64({key_sql}, 'bits')"
    # Each 6-bit chunk of the hash selects one of the word's 64 bits.
    masks = [
        f"shiftleft(1L, int(({bit_hash} >> {6 * i + 6}) & 63))"
        for i in range(_BITS_PER_KEY)
    ]
    return df.join(broadcast(pages_per_day), "dt", "left").selectExpr(
        "*",
        # Keys on days without pages match nothing; use the raw hash to avoid a skewed join key.
        f"coalesce(pmod({page_hash}, page_cnt), {page_hash}) as page",
        f"smallint(pmod({bit_hash}, {_WORDS_PER_PAGE})) as word",
        f"{' | '.join(masks)} as bits",
    )
