"""API record validation: each record becomes a typed attempt or gets its first failed rule.

The rules depend on JSON types (``is_correct`` may be ``1`` but not ``"1"``), so each of the five
keys is first parsed into a *field*: the column pair ``<key>_type`` and ``<key>_text``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from attemptlake.functions import clock, passback
from attemptlake.functions.json_text import json_type, with_json
from attemptlake.operators.parsing import with_pushdown_barrier, ensure_min_parallelism
from attemptlake.schema import (
    ATTEMPT_COLUMNS,
    ATTEMPT_TYPES,
    PASSBACK_FIELDS,
    RECORD_KEYS,
)

RECORD_TYPE = "struct<" + ", ".join(f"{key}: variant" for key in RECORD_KEYS) + ">"
FIELD_COLUMNS = [
    f"{key}_{suffix}" for key in RECORD_KEYS for suffix in ("type", "text")
]


def _is_missing(key: str) -> str:
    """Build a SQL predicate for absent, null, false, zero, or an empty string, array or object."""
    return f"""
        case {key}_type
            when 'string' then {key}_text = ''
            when 'number' then double({key}_text) = 0
            else coalesce({key}_text in ('false', '[]', '{{}}'), true)
        end"""


# Maps each reject reason to its SQL condition. Order matters: the first match is reported.
VALIDATION_RULES = {
    "not_an_object": "not is_object",
    "missing_user_id": _is_missing("lti_user_id"),
    "missing_attempt_type": _is_missing("attempt_type"),
    "missing_created_at": _is_missing("created_at"),
    "missing_passback": _is_missing("passback_params"),
    "user_id_not_string": "lti_user_id_type != 'string'",
    "bad_is_correct": "is_correct_type != 'null' and verdict is null",
    "bad_attempt_type": f"attempt_type_text not in {ATTEMPT_TYPES}",
    "bad_created_at": "made_at is null",
    "bad_passback_syntax": f"passback.status is null or passback.status = '{passback.BAD_SYNTAX}'",
    "passback_not_dict": f"passback.status = '{passback.NOT_DICT}'",
    "bad_passback_field": f"passback.status = '{passback.BAD_FIELD}'",
}

_VERDICT_SQL = """
    case is_correct_type
        when 'boolean' then is_correct_text = 'true'
        when 'number' then case double(is_correct_text) when 1 then true when 0 then false end
    end"""


def judge_raw(raw: DataFrame) -> DataFrame:
    """Validate the JSON in the ``raw`` column, adding ``reject_reason`` and the attempt columns.

    ``reject_reason`` is null for valid records; the attempt columns are null for invalid ones.
    """
    return validate_fields(read_fields(raw))


def valid_attempts(
    validated: DataFrame, extra_cols: Sequence[str] = ("src_pos",)
) -> DataFrame:
    """Select ``extra_cols`` and the attempt columns from valid records, without deduplicating."""
    return validated.filter("user_id is not null").select(*extra_cols, *ATTEMPT_COLUMNS)


def rejects(
    validated: DataFrame, extra_cols: Sequence[str] = ("src_pos", "batch_date")
) -> DataFrame:
    """Select ``extra_cols``, the reject reason and the raw text from rejected records."""
    return validated.filter("reject_reason is not null").select(
        *extra_cols, "reject_reason", "raw"
    )


def read_fields(raw: DataFrame) -> DataFrame:
    """Parse the JSON in the ``raw`` column, adding ``is_object`` and the five fields."""
    return split_record(
        with_json(ensure_min_parallelism(raw), "record", col("raw"), RECORD_TYPE).drop(
            "is_json"
        )
    )


def split_record(df: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct (``RECORD_TYPE``) into ``is_object`` and the five fields."""
    fields = {"is_object": expr("record is not null")}
    for key in RECORD_KEYS:
        value = expr(f"record.{key}")
        fields |= {f"{key}_type": json_type(value), f"{key}_text": value.cast("string")}
    return df.withColumns(fields).drop("record")


def decode_fields(fields: DataFrame) -> DataFrame:
    """Add ``verdict``, ``made_at`` and ``passback`` by decoding their source fields."""
    decoded = fields.withColumns(
        {
            "verdict": expr(_VERDICT_SQL),
            "made_at": clock.parse_api_time(get_string_field("created_at")),
        }
    )
    return passback.with_passback(decoded, get_string_field("passback_params"))


def get_string_field(key: str) -> Column:
    """Return a field's text if it is a JSON string, otherwise null."""
    return expr(f"case when {key}_type = 'string' then {key}_text end")


def validate_fields(fields: DataFrame) -> DataFrame:
    """Validate the five fields and replace them with ``reject_reason`` and the attempt columns."""
    extra_cols = [
        name for name in fields.columns if name not in ("is_object", *FIELD_COLUMNS)
    ]
    source_cols = {
        "user_id": "lti_user_id_text",
        **{name: f"passback.{name}" for name in PASSBACK_FIELDS},
        "is_correct": "verdict",
        "attempt_type": "attempt_type_text",
        "created_at": "made_at",
    }
    exprs = [
        f"if(reject_reason is null, {source_cols[name]}, null) {name}"
        for name in source_cols
    ]
    validated = (
        decode_fields(fields)
        .withColumn("reject_reason", _first_violated_rule(list(VALIDATION_RULES)))
        .selectExpr(*extra_cols, "reject_reason", *exprs)
    )
    return with_pushdown_barrier(validated, "reject_reason", *ATTEMPT_COLUMNS)


def rule_violations(raw: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Return JSON objects that violate any of the given rules, even if an earlier rule fails."""
    checked = decode_fields(read_fields(raw)).select(
        *raw.columns,
        when(col("is_object"), _first_violated_rule(reasons)).alias("broken_rule"),
    )
    return with_pushdown_barrier(checked, "broken_rule").filter(
        "broken_rule is not null"
    )


def _first_violated_rule(reasons: Sequence[str]) -> Column:
    branches = " ".join(
        f"when {VALIDATION_RULES[reason]} then '{reason}'" for reason in reasons
    )
    return expr(f"case {branches} end")


def passback_statuses(raw: DataFrame) -> DataFrame:
    """Decode every ``passback_params`` string, whether or not the rest of its record is valid."""
    decoded = decode_fields(read_fields(raw)).select("src_pos", "passback.*")
    return with_pushdown_barrier(decoded, "status", *PASSBACK_FIELDS).filter(
        "status is not null"
    )


def summarize_batches(validated: DataFrame) -> DataFrame:
    """Count received, processed and skipped records per batch. Duplicates count as processed."""
    return validated.groupBy("batch_date").agg(
        count("*").alias("received_cnt"),
        count_if(col("reject_reason").isNull()).alias("processed_cnt"),
        count("reject_reason").alias("skipped_cnt"),
    )


def judge_repaired(raw: DataFrame) -> DataFrame:
    """Normalize unambiguous formatting errors, then validate as in ``judge_raw``.

    Handles surrounding spaces or uppercase letters in ``attempt_type``, a quoted "0" or "1" in
    ``is_correct``, and a 'T' separator or missing fractional seconds in ``created_at``.
    """
    trimmed = trim(get_string_field("attempt_type"))
    attempt_type = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    time_text = regexp_replace(get_string_field("created_at"), r"(?s)\A(.{10})T", "$1 ")
    created_at = when(time_text.contains("."), time_text).otherwise(
        concat(time_text, lit(".0"))
    )
    is_quoted_flag = get_string_field("is_correct").isin("0", "1")
    repairs = {
        "attempt_type_text": coalesce(attempt_type, "attempt_type_text"),
        "created_at_text": coalesce(created_at, "created_at_text"),
        "is_correct_type": when(is_quoted_flag, "number").otherwise(
            col("is_correct_type")
        ),
    }
    return validate_fields(read_fields(raw).withColumns(repairs))


def schema_drift(raw: DataFrame) -> DataFrame:
    """Count the top-level keys of the records by JSON type, with the first and last batch seen."""
    return (
        with_json(
            ensure_min_parallelism(raw), "entries", col("raw"), "map<string, variant>"
        )
        .select("batch_date", explode_outer("entries").alias("field_name", "value"))
        .filter("field_name is not null")
        .groupBy("field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("record_cnt"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .withColumn("is_read", col("field_name").isin(RECORD_KEYS))
    )
