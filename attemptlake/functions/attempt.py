"""Derived columns and predicates for attempts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, when

from attemptlake.schema import RUN, SUBMIT

# Dashboard labels for correct and incorrect attempts.
CORRECT_LABEL = "Успешно"
INCORRECT_LABEL = "Неверно"


def day() -> Column:
    """Return the date of the attempt."""
    return col("created_at").cast("date")


def block() -> Column:
    """Return the ID of the task's course block, or null if it is missing or empty."""
    return nullif(col("lis_result_sourcedid"), lit(""))


def has_block() -> Column:
    """True if the attempt has a block ID. Unlike ``block()``, this allows predicate pushdown."""
    return col("lis_result_sourcedid") != ""


def is_run() -> Column:
    """True for a trial run."""
    return col("attempt_type") == RUN


def is_submit() -> Column:
    """True for a submit, graded or not."""
    return col("attempt_type") == SUBMIT


def has_verdict() -> Column:
    """True if the attempt was graded. Some runs are graded too."""
    return col("is_correct").isNotNull()


def is_graded_submit() -> Column:
    """True for a submit with a verdict."""
    return is_submit() & has_verdict()


def is_solution() -> Column:
    """True for a correct submit and false otherwise. Runs never count as solutions."""
    return is_submit() & col("is_correct").eqNullSafe(True)


def outcome_label() -> Column:
    """Return the dashboard label for the verdict, or null if the attempt is ungraded."""
    is_correct = col("is_correct")
    return when(is_correct, CORRECT_LABEL).when(~is_correct, INCORRECT_LABEL)
