"""Jointly estimate block difficulty and student ability with the Rasch model.

A student's first graded submit on a block is correct with probability sigmoid(ability -
difficulty). The fit minimises the negative log-likelihood plus an L2 penalty (half the sum of
squared parameters), alternating damped Newton steps between all blocks and all students. The
objective's Hessian is diagonally dominant by at least 1, so the largest absolute gradient entry
bounds every parameter's distance from its optimum and serves as the convergence criterion.

Student and block ids are encoded as integers once, so each iteration reads and shuffles three
integers per response regardless of id length.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
)

from attemptlake.functions.ratios import sigmoid
from attemptlake.models.sides import (
    BLOCK,
    USER,
    ParameterJoiner,
    checkpoint_with_totals,
)
from attemptlake.operators.blocks import graded_block_submits
from attemptlake.workspace import ScratchDir, checkpoint_df

_MAX_PASSES = 2000
# Student updates alternate standard and over-relaxed steps. The former corrects per-student error;
# the latter anticipates the next block update, which removes error shared across a whole course.
_STEP_SIZES = (1.0, 1.9)
# Initialise each block at the log odds of an incorrect response, with add-two smoothing.
_INITIAL_ESTIMATE_EXPR = f"if(kind = '{BLOCK}', ln((response_cnt - correct_cnt + 2) / (correct_cnt + 2)), 0d)"


def calibrate_difficulty(attempts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate the ``strength`` of every student and block: exp(ability) or exp(difficulty).

    ``tolerance`` bounds the error of each ability and difficulty.
    """
    first_responses = checkpoint_df(
        graded_block_submits(attempts)
        .groupBy("user_id", "block_id")
        .agg(min_by("is_correct", "created_at").cast("int").alias("hits"))
    )
    unpivot_expr = f"stack(2, '{USER}', user_id, '{BLOCK}', block_id) as (kind, item)"
    with ScratchDir(attempts.sparkSession) as scratch:
        items = scratch.keep(
            first_responses.selectExpr(unpivot_expr, "hits")
            .groupBy("kind", "item")
            .agg(count("*").alias("response_cnt"), F.sum("hits").alias("correct_cnt"))
            .withColumn("number", monotonically_increasing_id())
        )
        joiner = ParameterJoiner(items)
        id_lookup = items.withColumnRenamed("number", "value")
        encoded = joiner.joined(
            joiner.joined(first_responses, id_lookup, USER), id_lookup, BLOCK
        )
        responses = scratch.keep(
            encoded.selectExpr(
                "user_value as user_id", "block_value as block_id", "hits"
            )
        )
        initial = items.selectExpr(
            "kind",
            "number as item",
            f"{_INITIAL_ESTIMATE_EXPR} as value",
            "0d as checked",
        )
        params = (
            _fit_until_converged(responses, initial, joiner, tolerance, scratch)
            if joiner.sizes
            else initial
        )
        strengths = params.selectExpr("item as number", "exp(checked) as strength")
        return checkpoint_df(items.join(strengths, "number").drop("number"))


def _fit_until_converged(
    responses: DataFrame,
    params: DataFrame,
    joiner: ParameterJoiner,
    tolerance: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Update ``params`` until the ``checked`` values are within ``tolerance`` of the optimum."""
    for step_size in islice(cycle(_STEP_SIZES), _MAX_PASSES):
        params, totals = checkpoint_with_totals(
            scratch,
            improved(responses, params, joiner, step_size),
            F.max("steepness").alias("steepest"),
            avg("value").alias("mean"),
        )
        if totals["steepest"] <= tolerance:
            return params
        # Centre the parameters: a uniform shift preserves probabilities, and mean 0 minimises the penalty.
        params = params.withColumn("value", col("value") - totals["mean"])
    raise ArithmeticError(
        f"the fit did not reach its tolerance in {_MAX_PASSES} passes"
    )


def improved(
    responses: DataFrame,
    params: DataFrame,
    joiner: ParameterJoiner,
    stride: float = 1.0,
) -> DataFrame:
    """Update every ``value`` with a block step followed by a student step scaled by ``stride``.

    ``checked`` is the estimate between the two steps, and ``steepness`` bounds the gradient there.
    For students, that gradient is computed directly. For blocks, curvature decays at most
    exponentially along the step, which bounds the remaining gradient.
    """
    with_users = joiner.joined(responses, params, USER)
    blocks = _update_parameters(
        joiner.joined(with_users, params, BLOCK), BLOCK, effect=-1
    )
    users = _update_parameters(
        joiner.joined(with_users, blocks, BLOCK), USER, effect=+1, stride=stride
    )
    param_cols = ["kind", "item", "value"]
    return users.selectExpr(
        *param_cols, "old as checked", "abs(slope) as steepness"
    ).union(
        blocks.selectExpr(
            *param_cols, "value", "slope * slope / (curvature + abs(slope))"
        )
    )


def _update_parameters(
    responses: DataFrame, kind: str, effect: int, stride: float = 1.0
) -> DataFrame:
    """Take a damped Newton step for one ``kind``; ``effect`` is its sign in the success log odds."""
    return (
        responses.withColumn("chance", sigmoid(col("user_value") - col("block_value")))
        .groupBy(col(f"{kind}_id").alias("item"), col(f"{kind}_value").alias("old"))
        .agg(
            expr(f"{effect} * sum(hits - chance) as pull"),
            expr("sum(chance * (1 - chance)) + 1 as curvature"),
        )
        .selectExpr(
            f"'{kind}' as kind",
            "*",
            "pull - old as slope",
            f"old + {stride}d * sign(slope) * log1p(abs(slope) / curvature) as value",
        )
    )
