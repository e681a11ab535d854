"""Predict dropout risk for recently active students."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, explode, expr, lit

from attemptlake.functions import attempt
from attemptlake.models.logistic import fit_logistic
from attemptlake.operators.calendar import with_day
from attemptlake.workspace import checkpoint_df

# Aggregates over a student's active days, where ``ago`` is 1 on the day before the snapshot.
FEATURES = {
    "idle_days": "min(ago) filter (where ago > 0)",
    "days_last_week": "ln(1 + count_if(ago between 1 and 7))",
    "days_last_fortnight": "ln(1 + count_if(ago between 1 and 14))",
    "tenure": "ln(max(ago))",
    "regularity": "ln(try_divide(count_if(ago > 0), max(ago)))",
    "success": "ln((sum(if(ago > 0, correct, 0)) + 3) / (sum(if(ago > 0, wrong, 0)) + 3))",
}


def predict_dropout(
    attempts: DataFrame, cutoff: date, horizon_days: int = 14, past_snapshots: int = 4
) -> DataFrame:
    """Predict the dropout probability of students active in the ``horizon_days`` before ``cutoff``.

    The model is trained on weekly snapshots old enough for their labels to be known at the cutoff.
    Only the latest ``past_snapshots`` are used, but their features cover all prior history. Attempts
    from the cutoff onward only populate the ``dropped`` label, for evaluating the predictions.
    """
    snapshot_offsets = [0] + [horizon_days + 7 * week for week in range(past_snapshots)]
    snapshots = checkpoint_df(
        with_day(attempts)
        .groupBy("user_id", "dt")
        .agg(
            count_if(attempt.is_solution()).alias("correct"),
            count_if(attempt.is_submit() & ~col("is_correct")).alias("wrong"),
        )
        .repartition("user_id")
        .withColumn("shift", explode(lit(snapshot_offsets)))
        .withColumn("ago", datediff(lit(cutoff), "dt") - col("shift"))
        .groupBy("user_id", "shift")
        .agg(
            expr("max(dt) filter (where ago > 0) as last_active"),
            expr(f"count_if(ago <= 0 and ago > -{horizon_days}) = 0 as dropped"),
            *[expr(formula).alias(name) for name, formula in FEATURES.items()],
        )
        .filter(col("idle_days") <= horizon_days)
    )
    model = fit_logistic(snapshots.filter("shift > 0"), list(FEATURES), "dropped")
    return snapshots.filter("shift = 0").select(
        "user_id", "last_active", "dropped", model.probability().alias("p_dropout")
    )
