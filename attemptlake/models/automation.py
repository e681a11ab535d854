"""Detect shared logins and scripted accounts.

No labels are available, so detection is unsupervised. Each account is compared with the median
account on several signals, and scores high only if it is an outlier on most signals in a category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    stddev,
    when,
)

from attemptlake.functions import attempt, clock
from attemptlake.operators.blocks import ATTEMPT_ORDER
from attemptlake.operators.ordered import time_slice, with_lags
from attemptlake.operators.sessions import SESSION_GAP
from attemptlake.workspace import checkpoint_df

SHARED = "shared"
SCRIPTED = "scripted"
PERSONAL = "personal"

# Minimum number of seconds a person needs to read a verdict and edit their code.
RAPID_SECONDS = 10

# A signal's score saturates at this many robust standard deviations above the median account.
_SATURATION_DEVIATION = 4
# Attempt count at which the confidence weight on an account's scores is 0.5.
_HALF_CONFIDENCE = 10


@dataclass(frozen=True)
class Signal:
    """A SQL expression that is high for suspicious accounts, with a lower bound on its spread."""

    formula: str
    least_spread: float


SIGNALS = {
    SHARED: [
        Signal("ln(hours_per_day)", 0.2),
        Signal("client_switch_share", 0.03),
        Signal("block_switch_share", 0.05),
        Signal("ln(attempt_cnt / active_days)", 0.3),
    ],
    SCRIPTED: [
        Signal("rapid_share", 0.05),
        Signal("-ln(1 + typical_pause)", 0.2),
        Signal("-pause_spread", 0.1),
        Signal("submit_share", 0.1),
    ],
}


def account_behaviour(attempts: DataFrame) -> DataFrame:
    """Compute each account's volume, active hours, attempt timing and block/client switch rates."""
    block = attempt.block().alias("block")
    lagged_attempts = with_lags(
        attempts.select("user_id", *ATTEMPT_ORDER, "oauth_consumer_key", block),
        keys=["user_id"],
        order=ATTEMPT_ORDER,
        slices=time_slice(attempts),
        lags={
            "last_at": ("created_at", 1),
            "last_client": ("oauth_consumer_key", 1),
            "last_block": ("block", 1),
        },
    )
    curr_ts = col("created_at")
    prev_ts = col("last_at")
    pause = when(
        curr_ts - prev_ts <= clock.interval(SESSION_GAP),
        clock.seconds_between(prev_ts, curr_ts),
    )

    def count_active_periods(width) -> Column:
        return count_if(
            ~clock.slot(curr_ts, width).eqNullSafe(clock.slot(prev_ts, width))
        )

    def in_session_share(condition: str) -> Column:
        return expr(f"count_if(pause is not null and {condition}) / count(*)")

    return (
        lagged_attempts.withColumn("pause", pause)
        .groupBy("user_id")
        .agg(
            count("*").alias("attempt_cnt"),
            count_active_periods(clock.DAY).alias("active_days"),
            (count_active_periods(clock.HOUR) / count_active_periods(clock.DAY)).alias(
                "hours_per_day"
            ),
            in_session_share("oauth_consumer_key != last_client").alias(
                "client_switch_share"
            ),
            in_session_share("block != last_block").alias("block_switch_share"),
            in_session_share(f"pause < {RAPID_SECONDS}").alias("rapid_share"),
            expm1(avg(log1p("pause"))).alias("typical_pause"),
            stddev(log1p("pause")).alias("pause_spread"),
            (count_if(attempt.is_submit()) / count("*")).alias("submit_share"),
        )
    )


def score_accounts(attempts: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Return each account's behaviour with shared and scripted scores (0 to 1) and a ``verdict``."""
    accounts = checkpoint_df(account_behaviour(attempts))
    signals = [signal for group in SIGNALS.values() for signal in group]
    quartiles = accounts.agg(
        *[
            percentile_approx(expr(signal.formula), [0.25, 0.5, 0.75])
            for signal in signals
        ]
    ).first()
    signal_scores = {
        signal: _signal_score(signal, *(values or [0, 0, 0]))
        for signal, values in zip(signals, quartiles, strict=True)
    }
    confidence = expr(f"attempt_cnt / (attempt_cnt + {_HALF_CONFIDENCE})")
    scores = {
        f"{kind}_score": confidence
        * sum(signal_scores[signal] for signal in group)
        / len(group)
        for kind, group in SIGNALS.items()
    }
    verdict_expr = f"""
        case when greatest(shared_score, scripted_score) < {threshold} then '{PERSONAL}'
             when shared_score >= scripted_score then '{SHARED}'
             else '{SCRIPTED}' end"""
    return accounts.withColumns(scores).withColumn("verdict", expr(verdict_expr))


def personal_activity(attempts: DataFrame, scored_accounts: DataFrame) -> DataFrame:
    """Count daily active students and attempts, excluding accounts flagged by ``score_accounts``."""
    return (
        attempts.groupBy(attempt.day().alias("dt"), "user_id")
        .count()
        .join(scored_accounts.filter(col("verdict") != PERSONAL), "user_id", "anti")
        .groupBy("dt")
        .agg(count("*").alias("dau"), F.sum("count").alias("attempt_cnt"))
    )


def _signal_score(signal: Signal, q1: float, median: float, q3: float) -> Column:
    """Scale the signal's robust z-score and clip it to [0, 1]. Null values score 0."""
    robust_stddev = max((q3 - q1) / 1.349, signal.least_spread)
    deviation = (expr(signal.formula) - median) / (
        robust_stddev * _SATURATION_DEVIATION
    )
    return least(greatest(deviation, lit(0.0)), lit(1.0))
