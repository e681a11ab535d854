"""Student segmentation by activity level, share of trial runs and success rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    countDistinct,
    count_if,
    expr,
    lit,
    try_divide,
)

from attemptlake.functions import attempt
from attemptlake.parallel import side_by_side
from attemptlake.workspace import checkpoint_df

# Clustering features; each is standardized to a standard deviation of 1.
_FEATURE_EXPRS = ["ln(attempt_cnt)", "ln(active_days)", "run_share", "correct_share"]


def student_profiles(attempts: DataFrame) -> DataFrame:
    """Compute the four profile metrics for every student with a graded submit."""
    correct_cnt = count_if(attempt.is_solution())
    graded_cnt = count_if(attempt.is_graded_submit())
    return (
        attempts.groupBy("user_id")
        .agg(
            count("*").alias("attempt_cnt"),
            countDistinct(attempt.day()).alias("active_days"),
            (count_if(attempt.is_run()) / count("*")).alias("run_share"),
            try_divide(correct_cnt, graded_cnt).alias("correct_share"),
        )
        .filter("correct_share is not null")
    )


def student_segments(
    attempts: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a ``segment`` using the lowest-cost of ``num_runs`` k-means fits."""
    profiles = checkpoint_df(student_profiles(attempts))
    feature_stats = profiles.agg(
        *[
            expr(f"array(avg({feature}), stddev({feature}))")
            for feature in _FEATURE_EXPRS
        ]
    )
    scaled_features = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(
            _FEATURE_EXPRS, feature_stats.first(), strict=True
        )
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = side_by_side(
        features_df.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*profiles.columns, "segment")
