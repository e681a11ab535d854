"""Percentages, rates and odds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, log, rint, try_divide


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100, total)


def success_rate(successes: Column, submits: Column) -> Column:
    """Return the report's success percentage to two decimals, or 0 if there are no submits.

    The report scales the double, rounds half to even and scales back. ``round`` and ``bround``
    work on decimal digits instead and would give 3.13 for 1 of 32, or 0.58 for 23 of 4,000.
    """
    return coalesce(rint(percent(successes, submits) * 100) / 100, lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def smoothed_log_odds(successes: Column, trials: Column, prior: float) -> Column:
    """Return the log odds of success, kept finite by additive smoothing with ``prior``."""
    return log((successes + prior) / (trials - successes + prior))
