"""Validate raw records against all rules, or against individual rules to debug a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from attemptlake.functions import passback
from attemptlake.operators import validation
from attemptlake.plans import quarantine
from attemptlake.queries.common import create_empty_lake
from attemptlake.sources.tables import read_raw


def validate_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records as typed attempts with source positions, skipping invalid records."""
    return validation.valid_attempts(validation.judge_raw(read_raw(spark, data_dir)))


def attempt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with only the seven stored columns."""
    return validate_attempts(spark, data_dir).drop("src_pos")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected record with its first failed rule and return the table."""
    lake = create_empty_lake(spark)
    quarantine.quarantine_rejects(read_raw(spark, data_dir), lake)
    return lake.quarantine.read()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejects, normalize harmless format variations, and return recovered attempts."""
    lake = create_empty_lake(spark)
    quarantine.quarantine_rejects(read_raw(spark, data_dir), lake)
    quarantine.replay_quarantine(lake.quarantine, lake.recovered)
    return lake.recovered.read().drop("batch_date")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, processed and skipped records per batch for the run notification."""
    return validation.summarize_batches(validation.judge_raw(read_raw(spark, data_dir)))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types sent by the API, and when each was first and last seen."""
    return validation.schema_drift(read_raw(spark, data_dir))


def parse_passback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and the three fields of each passback literal."""
    return validation.passback_statuses(read_raw(spark, data_dir))


def passback_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fields of each valid passback literal."""
    return (
        parse_passback(spark, data_dir)
        .filter(col("status") == passback.OK)
        .drop("status")
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON type and text for each of the five record keys, or null if absent."""
    fields = validation.read_fields(read_raw(spark, data_dir))
    return fields.select("src_pos", *validation.FIELD_COLUMNS)


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw timestamp and its parsed value (null if unparseable)."""
    return _read_decoded_records(spark, data_dir).select(
        "src_pos",
        validation.get_string_field("created_at").alias("created_text"),
        col("made_at").alias("created_at"),
    )


def correctness_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw ``is_correct`` and its parsed value (null if absent or invalid)."""
    decoded = _read_decoded_records(spark, data_dir)
    return decoded.selectExpr(
        "src_pos", "is_correct_text as sent", "verdict as is_correct"
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records missing a user id, attempt type, timestamp or passback parameters."""
    reasons = [
        reason
        for reason in validation.VALIDATION_RULES
        if reason.startswith("missing_")
    ]
    return _read_rule_violations(spark, data_dir, *reasons)


def check_user_id_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose user id is not a string."""
    return _read_rule_violations(spark, data_dir, "user_id_not_string")


def check_is_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose ``is_correct`` is anything other than null, a boolean, 0 or 1."""
    return _read_rule_violations(spark, data_dir, "bad_is_correct")


def check_attempt_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an attempt type other than exactly 'run' or 'submit'."""
    return _read_rule_violations(spark, data_dir, "bad_attempt_type")


def check_passback_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a passback field that is neither a string nor None."""
    return _read_rule_violations(spark, data_dir, "bad_passback_field")


def _read_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.decode_fields(validation.read_fields(read_raw(spark, data_dir)))


def _read_rule_violations(
    spark: SparkSession, data_dir: str, *reasons: str
) -> DataFrame:
    return validation.rule_violations(read_raw(spark, data_dir), reasons).drop(
        "received_at"
    )
