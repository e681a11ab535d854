"""Logistic regression with predictions computed as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from attemptlake.functions.ratios import sigmoid

# Clip log odds to this magnitude so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, **replaced: Column) -> Column:
        """Return the predicted probability. Keyword arguments override features of the same name."""
        terms = [
            replaced.get(name, col(name)) * weight
            for name, weight in self.weights.items()
        ]
        log_odds = sum(terms, lit(self.intercept))
        return sigmoid(
            least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
        )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LogisticModel:
    """Fit a model for a boolean ``label``, with L2 regularisation scaled by 1 / row count.

    If either class is missing, return an intercept-only model predicting the smoothed positive rate.
    """
    total, positives = examples.agg(count("*"), count_if(label)).first()
    if positives in (0, total):
        return LogisticModel(math.log((positives + 1) / (total - positives + 1)), {})
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    estimator = LogisticRegression(regParam=1 / total, tol=1e-5)
    model = estimator.fit(
        vectors.select("features", col(label).cast("double").alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(features, weights, strict=True)))
