"""Quarantine rejected records and recover those with fixable formatting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from attemptlake.operators import validation
from attemptlake.operators.ordered import assign_row_numbers
from attemptlake.plans.load import Load, batch_dates, load_batches
from attemptlake.sinks.lake import Lake
from attemptlake.sinks.tables import UpsertTable, PartitionOverwriteTable
from attemptlake.workspace import ScratchDir


def quarantine_rejects(raw: DataFrame, lake: Lake) -> None:
    """Overwrite each batch's quarantine partition with its rejected records."""
    lake.quarantine.replace(
        validation.rejects(validation.judge_raw(raw)), batch_dates(raw)
    )


def replay_quarantine(
    quarantine: PartitionOverwriteTable, recovered: UpsertTable
) -> None:
    """Move records that are valid after repair to ``recovered``, with their original reject reason.

    Records are upserted before being removed from quarantine, so a failure in between loses no data.
    """
    quarantined = quarantine.read().withColumnRenamed("reject_reason", "first_reason")
    with ScratchDir(quarantine.spark) as scratch:
        revalidated = scratch.keep(
            validation.judge_repaired(quarantined)
            .drop("reject_reason")
            .withColumnRenamed("first_reason", "reject_reason")
        )
        recovered.upsert(revalidated.filter("user_id is not null"))
        quarantine.replace(
            revalidated.filter("user_id is null"), batch_dates(revalidated)
        )


def recover(lake: Lake) -> Load:
    """Replay the raw-ingest and daily-run quarantines, then load all recovered records."""
    replay_quarantine(lake.quarantine, lake.recovered)
    replay_quarantine(lake.run_quarantine, lake.run_recovered)
    recovered = lake.recovered.read().unionByName(
        lake.run_recovered.read(), allowMissingColumns=True
    )
    numbered, _ = assign_row_numbers(
        recovered, ["src_pos", "response_id", "pos"], "src_pos", first=0
    )
    return load_batches(numbered, lake)
