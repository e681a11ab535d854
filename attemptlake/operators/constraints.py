"""Constraints on the stored table. Parquet enforces none, so they are checked before writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length, shiftright, when

from attemptlake.schema import ATTEMPT_KEY, ATTEMPT_TYPES, MAX_USER_ID_LENGTH


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the stored table."""


def has_null_key() -> Column:
    """True if any column of the attempt key is null."""
    return expr(" or ".join(f"{name} is null" for name in ATTEMPT_KEY))


def has_long_user_id() -> Column:
    """True if the user id exceeds the maximum length. Validation does not reject such ids."""
    return length("user_id") > MAX_USER_ID_LENGTH


def has_unknown_type() -> Column:
    """True if the attempt is neither a run nor a submit."""
    return ~col("attempt_type").isin(*ATTEMPT_TYPES)


def violates_constraint() -> Column:
    """True if the row violates any row-level constraint; never null."""
    return has_null_key() | has_long_user_id() | has_unknown_type()


def check_batches(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each batch's violation counts, first invalid row position and ``loadable`` flag.

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    first_bad_pos = F.min(when(violates_constraint(), col("src_pos")))
    return staged.groupBy("batch_date").agg(
        F.count("*").alias("row_cnt"),
        count_if(has_null_key()).alias("null_cnt"),
        count_if(has_long_user_id()).alias("long_user_cnt"),
        count_if(has_unknown_type()).alias("bad_type_cnt"),
        first_bad_pos.alias("first_bad_pos"),
        first_bad_pos.isNull().alias("loadable"),
        *extra_aggs,
    )


def verify_table(attempts: DataFrame) -> None:
    """Raise ``ConstraintViolation`` on invalid rows, duplicate attempt keys or duplicate ids."""
    invalid_rows = attempts.filter(col("id").isNull() | violates_constraint())
    duplicate_keys = attempts.groupBy(*ATTEMPT_KEY).count().filter("count > 1")
    # Ids are dense, so pack them into 64-bit bitmaps to reduce the shuffle size.
    duplicate_ids = (
        attempts.groupBy(shiftright("id", 6))
        .agg(
            expr(
                "count(id) - bit_count(bit_or(shiftleft(1L, int(id & 63)))) as repeats"
            )
        )
        .filter("repeats > 0")
    )
    violations = (
        invalid_rows.selectExpr(
            "'rows with a null, over-long or unknown value' as offence", "1L as rows"
        )
        .union(duplicate_keys.selectExpr("'repeated attempt keys'", "count - 1"))
        .union(duplicate_ids.selectExpr("'repeated ids'", "repeats"))
    )
    if violation_counts := sorted(violations.groupBy("offence").sum("rows").collect()):
        raise ConstraintViolation(
            "; ".join(f"{violation}: {count}" for violation, count in violation_counts)
        )
