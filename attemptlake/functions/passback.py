"""Parsing of passback parameters, which arrive as Python dict literals.

Nearly all values are the ``repr`` of a small dict of plain strings and ``None``. These take a fast
path that splits the string in the JVM. The rest (escapes, other quote styles, nesting, malformed
text) fall back to ``ast.literal_eval``, which never executes code.
"""

from __future__ import annotations

import ast
import warnings

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, split
from pyspark.sql.types import StringType, StructField, StructType

from attemptlake.schema import PASSBACK_FIELDS

OK = "ok"
BAD_SYNTAX = "bad_syntax"
NOT_DICT = "not_dict"
BAD_FIELD = "bad_field"

_RESULT_FIELDS = ["status", *PASSBACK_FIELDS]
_RESULT_TYPE = StructType([StructField(name, StringType()) for name in _RESULT_FIELDS])

# Splitting {'a': 'b', 'c': 'd'} on quotes puts punctuation at even indices and strings at odd
# indices. The fast path requires the punctuation to match one of these templates.
_DICT_TEMPLATES = ["{_: _}", "{_: _, _: _}", "{_: _, _: _, _: _}"]
_KEY_PART_INDICES = (1, 5, 9)
_PART_CNT = 13

# Characters excluded from the fast path, SQL-escaped. This makes newline a safe sentinel for None.
_SPECIAL_CHARS = (r"\\", r"\n", r"\r", r"\0")
_NONE_SENTINEL = r"\n"


def with_passback(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``passback`` struct with the parse status and the three passback fields.

    The struct is null if ``text`` is null. The fields are null unless the status is ``OK``.
    """
    quote_nones_sql = rf"replace(_text, '\': None', '\': \'{_NONE_SENTINEL}\'')"
    fields_sql = ", ".join(
        f"{_simple_dict_value_sql(name)} as {name}" for name in PASSBACK_FIELDS
    )
    fast_path = expr(f"if(_is_plain, struct('{OK}' as status, {fields_sql}), null)")
    # Spark evaluates a Python UDF even in a branch that isn't taken, so fast-path rows pass null.
    fallback = arrow_udf(_read_literals, _RESULT_TYPE)(
        expr("if(_is_plain, null, _text)")
    )
    return (
        df.withColumn("_text", text)
        .withColumn("_parts", split(expr(quote_nones_sql), "'", _PART_CNT))
        .withColumn("_is_plain", _is_plain())
        .withColumn("passback", coalesce(fast_path, fallback))
        .drop("_text", "_parts", "_is_plain")
    )


def _is_plain() -> Column:
    punctuation = ", ".join(f"get(_parts, {i})" for i in range(0, _PART_CNT, 2))
    actual_template = f"concat_ws('_', {punctuation})"
    cases = " ".join(
        f"when {2 * template.count('_') + 1} then '{template}'"
        for template in _DICT_TEMPLATES
    )
    no_special_chars = " and ".join(
        f"not contains(_text, '{char}')" for char in _SPECIAL_CHARS
    )
    return expr(
        f"{actual_template} = case size(_parts) {cases} end and {no_special_chars}"
    )


def _simple_dict_value_sql(key: str) -> str:
    """Build SQL that extracts the last value for ``key`` from a fast-path dict's split parts."""
    cases = [
        f"when get(_parts, {i}) then get(_parts, {i + 2})"
        for i in reversed(_KEY_PART_INDICES)
    ]
    return f"nullif(case '{key}' {' '.join(cases)} end, '{_NONE_SENTINEL}')"


def _read_literals(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    with warnings.catch_warnings(action="ignore"):
        results = [_parse_literal(text) for text in encoded.dictionary.to_pylist()]
    result_type = pa.struct([(name, pa.string()) for name in _RESULT_FIELDS])
    return pa.array(results, result_type).take(encoded.indices)


def _parse_literal(text: str) -> dict[str, str]:
    try:
        literal = ast.literal_eval(text)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return {"status": BAD_SYNTAX}
    if not isinstance(literal, dict):
        return {"status": NOT_DICT}
    fields = {
        name: literal[name] for name in PASSBACK_FIELDS if literal.get(name) is not None
    }
    if not all(isinstance(value, str) for value in fields.values()):
        return {"status": BAD_FIELD}
    return {"status": OK} | {
        name: _fix_surrogates(value) for name, value in fields.items()
    }


def _fix_surrogates(text: str) -> str:
    """Combine escaped surrogate pairs and replace lone surrogates, which UTF-8 can't encode."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
