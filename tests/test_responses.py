"""Test decoding of saved API responses and coverage gap detection using synthetic bodies."""

import json
import random
from datetime import date

import pyarrow as pa

from attemptlake import schema
from attemptlake.plans import extract
from attemptlake.queries import extraction
from tests.support import datasets, model
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.datasets import at, make_df, response

DAY = date(2025, 12, 1)

RESPONSES_BY_OUTCOME = {
    "timeout": [(None, None), (None, "[1]")],
    "http_error": [(400, "[1]"), (503, "")],
    "malformed": [
        *[
            (200, body)
            for body in (None, "", " ", "[", '[{"a": 1}, {', "[1,]", "['a']", "[NaN]")
        ],
        *[
            (200, f"[1]{suffix}")
            for suffix in (" ok", " [2]", "]", ",[2]", ",0]", "\x0c")
        ],
    ],
    "not_array": [(200, body) for body in ("null", "7", '"[]"', '{"error": "x"}')],
    "empty": [(200, "[]"), (304, " [\n]\r\n")],
    "ok": [(399, "[null]"), (200, '[{"a": 1, "a": 2}, []]')],
}
CASES = [
    (outcome, *case)
    for outcome, cases in RESPONSES_BY_OUTCOME.items()
    for case in cases
]


def saved(spark):
    rows = [response(i, DAY, body, status) for i, (_, status, body) in enumerate(CASES)]
    return make_df(spark, rows, schema.API_RESPONSE_SCHEMA)


def test_unusable_responses_yield_no_records_and_are_quarantined_once(spark, lake):
    for _ in range(2):
        decoded = extract.decode_saved_responses(saved(spark), lake)
    assert_rows(decoded.select("pos", "raw"), [(1, "null"), (1, '{"a":2}'), (2, "[]")])
    quarantined = lake.unusable_responses.read().select(
        "outcome", "http_status", "body"
    )
    assert_rows(quarantined, [case for case in CASES if case[0] not in ("ok", "empty")])


def test_decoding_preserves_values_and_types(spark, any_data):
    def get_string_field(element, key):
        value = element.get(key) if isinstance(element, dict) else None
        return value if isinstance(value, str) else None

    expected = {
        (row["response_id"], pos): (
            model.json_type(element),
            get_string_field(element, "lti_user_id"),
            get_string_field(element, "created_at"),
            element,
        )
        for row in datasets.read(any_data, "api_responses")
        for pos, element in enumerate(model.extract_records(row) or [], 1)
    }
    decoded = extraction.decode_responses(spark, any_data).collect()
    assert {row[:2]: (*row[2:5], json.loads(row.raw)) for row in decoded} == expected
    assert_rows(
        extraction.response_records(spark, any_data), [row.asDict() for row in decoded]
    )
    assert len(decoded) == len(expected)


def test_coverage_gaps_with_random_nested_and_overlapping_ranges(spark, tmp_path):
    rng = random.Random(3)
    starts = [rng.randrange(90) for _ in range(400)]
    rows = [
        response(
            i, DAY, [], rng.choice([200, 500]), f"c{i % 7}", (start, start + i % 5)
        )
        for i, start in enumerate(starts)
    ]
    data_dir = datasets.write(tmp_path, api_responses=rows)
    gaps = extraction.extract_coverage_gaps(spark, data_dir)
    assert_matches_sql(gaps, extraction.COVERAGE_GAPS_SQL, data_dir)
