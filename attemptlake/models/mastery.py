"""Knowledge tracing: estimate how a student's mastery of a skill changes with each submit.

The model is performance factors analysis (Pavlik, Cen and Koedinger, 2009): the odds of a correct
answer depend on the student's prior successes and failures on the skill. Recent verdicts get extra
weight (Galyardt and Goldin, 2015), and the student's history across all skills and the block's
history are additional features. All features are running counts, so even the longest history is
processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, struct, zeroifnull

from attemptlake.functions import clock
from attemptlake.models.logistic import fit_logistic
from attemptlake.models.submit_success import (
    historical_log_odds,
    with_prior_verdict_counts,
)
from attemptlake.operators.blocks import graded_block_submits, attempts_with_block
from attemptlake.operators.calendar import ALL_DAYS, DayRange, filter_by_days
from attemptlake.operators.components import connected_components
from attemptlake.operators.ordered import time_slice, with_lags
from attemptlake.operators.salting import broadcast_or_salted_join
from attemptlake.operators.sessions import SESSION_GAP
from attemptlake.workspace import checkpoint_df

_USER_SKILL_KEY = ["user_id", "skill_id"]
_PRACTICE_FEATURES = ["successes", "failures", "form"]

# Window size for ``form``: correct minus incorrect among a student's latest submits on the skill.
_RECENT_SUBMITS = 3


def infer_skills(attempts: DataFrame) -> DataFrame:
    """Map ``block_id`` to ``skill_id`` by clustering blocks that students work on together.

    Block ids are opaque, so each block is linked to the one that most students start directly before
    or after it in the same session. A skill is a connected component, identified by its smallest
    block id; an unlinked block is its own skill.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at", "block_id")
    pause = col("first_at") - lag("first_at").over(user_window)
    first_attempts = checkpoint_df(
        attempts_with_block(attempts)
        .groupBy("user_id", "block_id")
        .agg(F.min("created_at").alias("first_at"))
    )
    edges = (
        first_attempts.withColumns(
            {"before": lag("block_id").over(user_window), "pause": pause}
        )
        .filter(col("pause") <= clock.interval(SESSION_GAP))
        .selectExpr("stack(2, before, block_id, block_id, before) as (one, other)")
        .groupBy("one", "other")
        .count()
        .groupBy("one")
        .agg(F.max(struct("count", "other"))["other"].alias("other"))
    )
    components = connected_components(edges, "one", "other").toDF(
        "block_id", "skill_id"
    )
    blocks = (
        first_attempts.select("block_id")
        .distinct()
        .join(components, "block_id", "left")
    )
    return blocks.withColumn("skill_id", coalesce("skill_id", "block_id"))


def tagged_skills(tags: DataFrame) -> DataFrame:
    """Map ``block_id`` to ``skill_id`` using each block's latest author tag with a non-empty skill."""
    valid_tags = tags.filter("block_id != '' and skill != ''")
    return valid_tags.groupBy("block_id").agg(
        max_by("skill", "tag_id").alias("skill_id")
    )


def trace_mastery(
    attempts: DataFrame,
    skills: DataFrame | None = None,
    learn_from: DayRange = ALL_DAYS,
) -> DataFrame:
    """Return one row per graded submit, with skill mastery before and after its verdict.

    Mastery is the probability of a correct answer on a block with even odds, and ``p_correct`` is
    the probability on the actual block. ``skills`` maps each block to one skill and is inferred by
    default; an unmapped block is its own skill. Skill inference and model training use only the
    days in ``learn_from``.
    """
    if skills is None:
        skills = infer_skills(filter_by_days(attempts, learn_from))
    graded = graded_block_submits(attempts).select(
        "id", "user_id", "block_id", "is_correct", "created_at"
    )
    submits = checkpoint_df(
        broadcast_or_salted_join(
            graded, checkpoint_df(skills), ["block_id"], ["id"], "left"
        ).withColumn("skill_id", coalesce("skill_id", "block_id"))
    )
    examples = checkpoint_df(
        _with_recent_performance(submits)
        .join(_practice_counts(submits), "id")
        .join(historical_log_odds(submits, "user_id", "user_record"), "id")
        .join(historical_log_odds(submits, "block_id", "block_record"), "id")
    )
    model = fit_logistic(
        filter_by_days(examples, learn_from),
        [*_PRACTICE_FEATURES, "user_record", "block_record"],
        "is_correct",
    )
    neutral_block = {"block_record": lit(0.0)}
    features_after = {
        name: col(f"{name}_after") for name in [*_PRACTICE_FEATURES, "user_record"]
    }
    return examples.select(
        *[
            "id",
            "user_id",
            "skill_id",
            "block_id",
            "created_at",
            "is_correct",
            "opportunity",
        ],
        model.probability().alias("p_correct"),
        model.probability(**neutral_block).alias("mastery_before"),
        model.probability(**neutral_block, **features_after).alias("mastery_after"),
    )


def _practice_counts(submits: DataFrame) -> DataFrame:
    """Return each submit's ordinal on its skill and log1p verdict counts before and after it."""
    return with_prior_verdict_counts(submits, _USER_SKILL_KEY).selectExpr(
        "id",
        "hits + misses + 1 as opportunity",
        "log1p(hits) as successes",
        "log1p(misses) as failures",
        "log1p(hits + int(is_correct)) as successes_after",
        "log1p(misses + int(not is_correct)) as failures_after",
    )


def _with_recent_performance(submits: DataFrame) -> DataFrame:
    """Add the student's recent performance (``form``) on the skill before and after each submit."""
    lags = {
        f"verdict_{offset}": ("is_correct", offset)
        for offset in range(_RECENT_SUBMITS + 1)
    }
    scores = [zeroifnull(2 * col(name).cast("int") - 1) for name in lags]
    lagged_submits = with_lags(
        submits, _USER_SKILL_KEY, ["created_at"], time_slice(submits), lags
    )
    return lagged_submits.withColumns(
        {"form": sum(scores[1:]), "form_after": sum(scores[:-1])}
    ).drop(*lags)
