"""Predict whether a submit will be correct, so a trial run can be suggested if that is unlikely."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from attemptlake.functions import attempt, clock
from attemptlake.functions.ratios import smoothed_log_odds
from attemptlake.models.logistic import fit_logistic
from attemptlake.operators.blocks import ATTEMPT_ORDER, attempts_with_block
from attemptlake.operators.ordered import time_slice, with_prefix_sums, with_lags
from attemptlake.workspace import checkpoint_df

FEATURES = ["user_record", "block_record", "user_form", "recent_failures", "was_tested"]

# Smoothing pseudo-count added to both the correct and the incorrect submit counts.
_PRIOR = 3
# Number of a student's latest graded submits used for ``user_form`` and ``recent_failures``.
_RECENT_SUBMITS = 5


def predict_submit_success(attempts: DataFrame, cutoff: date) -> DataFrame:
    """Train on the graded submits before ``cutoff`` and predict ``p_correct`` for the rest."""
    examples = checkpoint_df(submit_features(attempts))
    is_training = col("created_at") < clock.timestamp_ntz_literal(cutoff)
    model = fit_logistic(examples.filter(is_training), FEATURES, "is_correct")
    probability = model.probability().alias("p_correct")
    return examples.filter(~is_training).select("id", "is_correct", probability)


def submit_features(attempts: DataFrame) -> DataFrame:
    """Build point-in-time features for each graded submit from strictly earlier attempts.

    Features depend only on attempt order, not elapsed time. No task processes more than one time
    slice of a student or block.
    """
    lagged_attempts = with_lags(
        attempts_with_block(attempts).select(
            "id", "user_id", "block_id", "is_correct", *ATTEMPT_ORDER
        ),
        keys=["user_id", "block_id"],
        order=ATTEMPT_ORDER,
        slices=time_slice(attempts),
        lags={"type_before": ("attempt_type", 1), "time_before": ("created_at", 1)},
    )
    was_tested = (
        "int((type_before = 'run' and time_before < created_at) is true) as was_tested"
    )
    submits = checkpoint_df(
        lagged_attempts.filter(attempt.is_graded_submit()).selectExpr(
            "id", "user_id", "block_id", "is_correct", "created_at", was_tested
        )
    )

    offsets = range(1, _RECENT_SUBMITS + 1)
    lags = {
        f"{name}_{offset}": (name, offset)
        for name in ("is_correct", "block_id")
        for offset in offsets
    }
    lagged_submits = with_lags(
        submits, ["user_id"], ["created_at"], time_slice(submits), lags
    )
    net_correct_expr = " + ".join(
        f"zeroifnull(2 * int(is_correct_{offset}) - 1)" for offset in offsets
    )
    failures_expr = " + ".join(
        f"int((block_id_{offset} = block_id and not is_correct_{offset}) is true)"
        for offset in offsets
    )
    return (
        lagged_submits.selectExpr(
            "*",
            f"{net_correct_expr} as user_form",
            f"log1p({failures_expr}) as recent_failures",
        )
        .join(historical_log_odds(submits, "user_id", "user_record"), "id")
        .join(historical_log_odds(submits, "block_id", "block_record"), "id")
        .select("id", "is_correct", "created_at", *FEATURES)
    )


def with_prior_verdict_counts(submits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each group's strictly earlier correct (``hits``) and incorrect (``misses``) submits."""
    correct_flag = col("is_correct").cast("int")
    sliced = submits.withColumns(
        {
            "tick": clock.slot(col("created_at"), clock.MICROSECOND),
            "slice": time_slice(submits),
        }
    )
    with_counts = with_prefix_sums(
        sliced,
        keys,
        "tick",
        "slice",
        {"hits": correct_flag, "misses": 1 - correct_flag},
    )
    return with_counts.drop("tick", "slice")


def historical_log_odds(submits: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return, per submit ``id``, the smoothed log odds of earlier verdicts for the same ``key``.

    ``output_col`` excludes the submit's own verdict; ``<output_col>_after`` includes it.
    """
    correct_cnt = col("hits")
    graded_cnt = col("hits") + col("misses")
    log_odds_after = smoothed_log_odds(
        correct_cnt + col("is_correct").cast("int"), graded_cnt + 1, _PRIOR
    )
    return with_prior_verdict_counts(submits, [key]).select(
        "id",
        smoothed_log_odds(correct_cnt, graded_cnt, _PRIOR).alias(output_col),
        log_odds_after.alias(f"{output_col}_after"),
    )
