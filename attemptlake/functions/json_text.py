"""Strict JSON parsing into variants, which preserve each value's JSON type.

Spark's parser rejects some valid JSON: numbers over 1,000 digits, 1,000 levels of nesting and keys
over 50,000 characters. Long inputs that it rejects, and inputs with numbers outside the double
range, therefore fall back to a Python UDF. The UDF returns a copy clamped to those limits, along
with the raw text of each array element. All other inputs are parsed in the JVM.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    octet_length,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from attemptlake.operators.parsing import with_pushdown_barrier

# Shorter inputs cannot hit any of Spark's parser limits.
_MIN_LENGTH_OVER_LIMITS = 1000
_HUGE_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:\d{200}|[\d.]++[eE][+-]?\d{3})"

# Limits applied to the clamped copy.
_MAX_DEPTH = 100
_MAX_KEY_LENGTH = 20_000
_MAX_STRING_LENGTH = 9_000_000

_REPARSE_RESULT_TYPE = pa.struct(
    {"stand_in": pa.string(), "element_texts": pa.list_(pa.string())}
)
_ELEMENT_PREFIX_PATTERN = re.compile(r"[ \t\r\n]*+[\[,][ \t\r\n]*+(?!])")


def with_json(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Parse ``text`` into ``output_col`` and add an ``is_json`` validity flag.

    Valid JSON is exactly one value, optionally surrounded by whitespace. ``output_col`` is null if
    the text is invalid or the value doesn't match ``data_type``. Duplicate keys keep their last
    value; Spark only supports this through a session config, which this function enables.

    For ``array<variant>``, also add ``element_texts``. It holds the raw text of each element when
    the variants come from the Python fallback's clamped copy, and is null otherwise.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_variant_array = data_type == "array<variant>"
    needs_reparse = ~col("is_json") & (octet_length(text) >= _MIN_LENGTH_OVER_LIMITS)
    if is_variant_array:
        needs_reparse |= text.rlike(_HUGE_NUMBER_PATTERN)
    # Spark stops parsing after the first value and ignores trailing text. To detect that, parse
    # "[text, hash of text]": the hash is the second element only if the text is exactly one value.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    reparsed = arrow_udf(_reread, from_arrow_type(_REPARSE_RESULT_TYPE))(
        when(needs_reparse, text)
    )
    extra_cols = (
        {"element_texts": col("_reread.element_texts")} if is_variant_array else {}
    )
    resolved = expr(
        "coalesce(try_parse_json(_reread.stand_in), if(is_json, _sealed, null))"
    )
    parsed_df = (
        df.withColumn("_sealed", wrapped)
        .withColumn(
            "is_json", try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel)
        )
        .withColumn("_reread", reparsed)
        .withColumns({"_sealed": resolved, **extra_cols})
        .withColumn("is_json", col("_sealed").isNotNull())
        .withColumn(output_col, try_variant_get("_sealed", "$[0]", data_type))
    )
    return with_pushdown_barrier(parsed_df.drop("_sealed", "_reread"), output_col)


def is_json_array(text: str) -> bool:
    """Return whether ``with_json`` would parse the text as an array."""
    try:
        return isinstance(_build_decoder().decode(text), list)
    except (ValueError, RecursionError):
        return False


def json_type(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if missing."""
    type_mapping = expr(
        "map('STR', 'string', 'VOI', 'null', 'BIG', 'number', 'OBJ', 'object', "
        "'BOO', 'boolean', 'ARR', 'array', 'DEC', 'number', 'DOU', 'number')"
    )
    return type_mapping[substring(schema_of_variant(value), 1, 3)]


def _reread(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    results = [_reparse_json(text) for text in encoded.dictionary.to_pylist()]
    return pa.array(results, _REPARSE_RESULT_TYPE).take(encoded.indices)


def _reparse_json(text: str) -> dict:
    """Return the array-wrapped clamped value and raw element texts, or ``{}`` for invalid JSON."""
    decoder = _build_decoder()
    try:
        value = decoder.decode(text)
    except (ValueError, RecursionError):
        return {}
    elements, end = [], 0
    while prefix := _ELEMENT_PREFIX_PATTERN.match(text, end):
        _, end = decoder.raw_decode(text, prefix.end())
        elements.append(text[prefix.end() : end])
    return {
        "stand_in": json.dumps([_clamp_to_limits(value, _MAX_DEPTH)]),
        "element_texts": elements,
    }


def _build_decoder() -> json.JSONDecoder:
    def parse_clamped_float(text: str) -> float:
        return max(-sys.float_info.max, min(float(text), sys.float_info.max))

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(
        parse_int=lambda text: (
            int(text) if len(text) < 40 else parse_clamped_float(text)
        ),
        parse_float=parse_clamped_float,
        parse_constant=reject_constant,
    )


def _clamp_to_limits(value, depth: int):
    if isinstance(value, str):
        return value[:_MAX_STRING_LENGTH]
    if isinstance(value, list):
        return [_clamp_to_limits(item, depth - 1) for item in value if depth]
    if isinstance(value, dict):
        return {
            key[:_MAX_KEY_LENGTH]: _clamp_to_limits(value[key], depth - 1)
            for key in value
            if depth
        }
    return value
