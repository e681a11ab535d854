"""Shared helpers for models with per-student and per-block parameters.

Parameters are stored in a table with a ``kind`` ('user' or 'block') and an ``item`` (its id), which
each iteration joins to the facts and rewrites. Size affects only the join strategy: a side is
broadcast if its row count is known to be small; otherwise a salted join handles skew from hot users
and blocks. Facts are pre-aggregated before the shuffle, and only each iteration's progress metrics
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col

from attemptlake.operators.salting import broadcast_or_salted_join
from attemptlake.workspace import ScratchDir

USER, BLOCK = KINDS = ("user", "block")


class ParameterJoiner:
    """Joins facts to parameters, assuming every iteration has the same keys as ``parameters``."""

    def __init__(self, parameters: DataFrame, further_keys: Sequence[str] = ()):
        self.sizes = dict(parameters.groupBy("kind").count().collect())
        self._further_keys = list(further_keys)

    def joined(self, facts: DataFrame, parameters: DataFrame, kind: str) -> DataFrame:
        """Join the ``value`` for ``kind`` to the facts, as ``user_value`` or ``block_value``."""
        join_keys = [f"{kind}_id", *self._further_keys]
        kind_parameters = parameters.filter(col("kind") == kind).selectExpr(
            f"item as {kind}_id", *self._further_keys, f"value as {kind}_value"
        )
        salt_by = [f"{other}_id" for other in KINDS if other != kind]
        return broadcast_or_salted_join(
            facts,
            kind_parameters,
            join_keys,
            salt_by,
            table_rows=self.sizes.get(kind, 0),
        )


def checkpoint_with_totals(
    scratch: ScratchDir, parameters: DataFrame, *totals: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint one iteration's parameters and collect their ``totals`` during the write."""
    observation = Observation()
    return scratch.keep(parameters.observe(observation, *totals)), observation.get
