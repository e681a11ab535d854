"""Compute Elo ratings for students and blocks with daily updates.

A graded submit's residual (``surprise``) is its outcome minus the probability predicted by the
day's opening ratings. At the end of the day a student gains, and a block loses, ``K_FACTOR`` times
their mean residual.

The calendar is partitioned into *spans* of consecutive days, which are processed in order. The days
of a span are solved together by fixed-point iteration: given an estimate of every opening rating on
every active day, each student's and block's history is recomputed independently to give the next
estimate. Each iteration makes at least one more day exact, and the error on the remaining days
decays like 1 / n! after n iterations.

Low-volume days therefore share a few iterations, while a high-volume day forms its own span and
needs only one. Each closing rating is written directly to the next span in which its item is
active, so no span reads or rewrites the ratings of inactive items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    unix_date,
    xxhash64,
)

from attemptlake.files import Folder
from attemptlake.models.sides import (
    BLOCK,
    USER,
    ParameterJoiner,
    checkpoint_with_totals,
)
from attemptlake.operators.blocks import graded_block_submits
from attemptlake.operators.calendar import with_day
from attemptlake.sources.tables import create_summary_df
from attemptlake.workspace import ScratchDir, checkpoint_df

START_RATING = 1500.0
K_FACTOR = 32.0
# Log odds per rating point: a 400-point difference corresponds to 10:1 odds.
_LOG_ODDS_PER_POINT = math.log(10) / 400

# A span has converged when an iteration changes every rating by less than this many points.
_CONVERGENCE_TOLERANCE = 1e-6

# A day's matches are split into one slice (salt bucket) per this many active students and blocks.
_SLICE_RATINGS = 25_000


def daily_matches(attempts: DataFrame) -> DataFrame:
    """Count graded submits (``tries``) and correct submits (``hits``) per day, student and block."""
    return (
        with_day(graded_block_submits(attempts))
        .groupBy("dt", "user_id", "block_id")
        .agg(count("*").alias("tries"), count_if("is_correct").alias("hits"))
    )


def rate_history(attempts: DataFrame, max_span_ratings: int = 200_000) -> DataFrame:
    """Return each item's final rating and number of rated days over all of ``attempts``.

    Days are grouped into spans of up to ``max_span_ratings`` ratings, one per item and day. This
    limit bounds the work repeated per iteration and should not exceed the broadcast row threshold.
    """
    spark = attempts.sparkSession
    with ScratchDir(spark) as scratch:
        items, encoded_matches = _encode_ids(scratch, daily_matches(attempts).dropna())
        calendar, span_ends = _assign_spans(items, max_span_ratings)
        matches = _SpanPartitionedTable(scratch, "matches")
        pending = _SpanPartitionedTable(scratch, "waiting")
        matches.add(
            encoded_matches.join(calendar, "dt")
            .repartition("dt", pmod(xxhash64("user_id"), "slices"))
            .drop("slices")
        )

        def write_to_next_span(ratings: DataFrame) -> None:
            with_span = ratings.join(calendar, get("days", 0) == col("dt"), "left")
            pending.add(
                with_span.select(*ratings.columns, "span").fillna(
                    len(span_ends), "span"
                )
            )

        write_to_next_span(
            items.selectExpr(
                "kind", "value as item", "days", f"{START_RATING}d as rating"
            )
        )
        for span, last_day in enumerate(span_ends):
            opening_ratings = pending.read(span)
            span_days_expr = f"explode(filter(days, dt -> dt <= {last_day})) as dt"
            guess = opening_ratings.selectExpr(
                "kind", "item", span_days_expr, "rating as value"
            )
            remaining_days_expr = f"filter(days, dt -> dt > {last_day}) as days"
            with ScratchDir(spark, scratch.path) as span_scratch:
                closing_ratings = _solve_span_ratings(
                    span_scratch, matches.read(span), guess
                )
                remaining_days = opening_ratings.selectExpr(
                    "kind", "item", remaining_days_expr
                )
                write_to_next_span(
                    remaining_days.join(closing_ratings, ["kind", "item"])
                )

        final_ratings = pending.read(len(span_ends)).selectExpr(
            "item as value", "rating"
        )
        columns = ["kind", "item", "bigint(size(days)) as day_cnt", "rating"]
        return checkpoint_df(items.join(final_ratings, "value").selectExpr(*columns))


def improved(matches: DataFrame, guess: DataFrame, sides: ParameterJoiner) -> DataFrame:
    """Run one iteration, returning each item's opening (``value``) and ``closing`` rating per day.

    ``moved`` is the absolute change from ``guess``, which must be exact for an item's first day.
    Each day's gain is linearised around the guess with respect to the item's own rating. Sorting
    happens only within one item's days, so its size is bounded by the calendar.
    """
    scored_matches = sides.joined(
        sides.joined(matches, guess, USER), guess, BLOCK
    ).selectExpr(
        "*",
        f"1 / (1 + exp((block_value - user_value) * {_LOG_ODDS_PER_POINT}d)) as chance",
        "hits - tries * chance as surprise",
    )
    daily_updates = (
        scored_matches.selectExpr(
            f"""stack(2, '{USER}', user_id, user_value, surprise,
                         '{BLOCK}', block_id, block_value, -surprise) as (kind, item, old, gain)""",
            *["dt", "tries", "tries * chance * (1 - chance) as variance"],
        )
        .groupBy("kind", "item", "dt", "old")
        .agg(
            expr(f"{K_FACTOR}d * sum(gain) / sum(tries) as gain"),
            expr(
                f"{K_FACTOR * _LOG_ODDS_PER_POINT}d * sum(variance) / sum(tries) as drag"
            ),
        )
    )
    history_expr = """
        aggregate(days, array(days[0].old), (past, day) -> array_append(
            past, element_at(past, -1) + day.gain - day.drag * (element_at(past, -1) - day.old)))"""
    return (
        daily_updates.groupBy("kind", "item")
        .agg(expr("sort_array(collect_list(struct(dt, old, gain, drag))) as days"))
        .selectExpr("kind", "item", "days", f"{history_expr} as history")
        .selectExpr("kind", "item", "history", "posexplode(days) as (no, day)")
        .selectExpr(
            *["kind", "item", "day.dt"],
            "history[no] as value",
            "history[no + 1] as closing",
            "abs(history[no] - day.old) as moved",
        )
    )


def _encode_ids(scratch: ScratchDir, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the items with integer ids (``value``) and sorted ``days``, and the encoded matches.

    Dates are also encoded as integers. Encoding keeps the long string ids out of the iterations.
    """
    matches = scratch.keep(matches.withColumn("dt", unix_date("dt")))
    unpivot_expr = f"stack(2, '{USER}', user_id, '{BLOCK}', block_id) as (kind, item)"
    items = scratch.keep(
        matches.selectExpr(unpivot_expr, "dt")
        .groupBy("kind", "item")
        .agg(sort_array(collect_set("dt")).alias("days"))
        .withColumn("value", monotonically_increasing_id())
    )
    joiner = ParameterJoiner(items)
    for kind in (BLOCK, USER):
        encoded = joiner.joined(matches, items, kind).drop(f"{kind}_id")
        matches = encoded.withColumnRenamed(f"{kind}_value", f"{kind}_id")
    return items, matches


def _assign_spans(
    items: DataFrame, max_span_ratings: int
) -> tuple[DataFrame, list[int]]:
    """Return each day's ``span`` and number of ``slices``, and the last day of every span."""
    daily_counts = (
        items.select(explode("days").alias("dt")).groupBy("dt").count().collect()
    )
    rows, span_ends, remaining_capacity = [], {}, 0
    for day, item_count in sorted(daily_counts):
        if item_count > remaining_capacity:
            span = len(span_ends)
            remaining_capacity = max_span_ratings
        remaining_capacity -= item_count
        span_ends[span] = day
        rows.append(
            {"dt": day, "span": span, "slices": math.ceil(item_count / _SLICE_RATINGS)}
        )
    calendar = create_summary_df(
        items.sparkSession, rows, "dt int, span int, slices int"
    )
    return broadcast(calendar), list(span_ends.values())


def _solve_span_ratings(
    scratch: ScratchDir, matches: DataFrame, guess: DataFrame
) -> DataFrame:
    """Iterate one span to convergence and return each item's final ``rating``."""
    joiner = ParameterJoiner(guess, further_keys=["dt"])
    max_delta = math.inf
    while max_delta >= _CONVERGENCE_TOLERANCE:
        updated = improved(matches, guess, joiner)
        guess, totals = checkpoint_with_totals(
            scratch, updated, F.max("moved").alias("moved")
        )
        max_delta = totals["moved"]
    return guess.groupBy("kind", "item").agg(max_by("closing", "dt").alias("rating"))


class _SpanPartitionedTable(Folder):
    """A temporary Parquet table partitioned by ``span``, so each span reads only its partition."""

    def __init__(self, scratch: ScratchDir, name: str):
        super().__init__(scratch.spark, scratch.child(name))

    def add(self, df: DataFrame) -> None:
        self._none = df.drop("span").limit(0)
        df.write.mode("append").partitionBy("span").parquet(self.path)

    def read(self, span: int) -> DataFrame:
        if not self.has(f"span={span}"):
            return self._none
        return self.spark.read.schema(self._none.schema).parquet(
            self.child(f"span={span}")
        )
