"""Tests for raw record validation. All records and their corruptions are synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from attemptlake import schema
from attemptlake.operators import validation
from attemptlake.plans import quarantine
from attemptlake.queries import records
from tests.support import model
from tests.support.compare import assert_rows
from tests.support.datasets import ABSENT, make_df, make_raw_rows, read, record

# Input values by record key and expected reject reason. A reason of None means valid.
REJECT_CASES = {
    "lti_user_id": {
        "missing_user_id": [ABSENT, None, "", 0, 0.0, -0.0, False, [], {}],
        "user_id_not_string": [42, 0.5, True, ["u"], {"id": "u"}],
        None: [" ", "0", "false", "[]", "x" * 33],
    },
    "attempt_type": {
        "missing_attempt_type": [ABSENT, "", 0],
        "bad_attempt_type": ["Run", " run", "submit\n", 1, ["run"]],
        None: ["run"],
    },
    "is_correct": {
        "bad_is_correct": [2, -1, 0.5, 1e30, "1", "true", "", [], {}],
        None: [ABSENT, None, 0, 1, 0.0, 1.0, True, False],
    },
    "created_at": {
        "missing_created_at": [ABSENT, None, "", 0],
        "bad_created_at": [
            *[
                "2025-12-01 10:00:00",
                "2025-12-01T10:00:00.1",
                "2025-12-01 10:00:00.1234567",
            ],
            *[
                "2025-12-01 10:00:00.1+03:00",
                "2025-12-01 10:00:00.1\n",
                " 2025-12-01 10:00:00.1",
            ],
            *[
                "2025-02-30 10:00:00.1",
                "2025-12-01 24:00:00.0",
                "2025-12-01 10:00:60.0",
            ],
            *["0000-01-01 00:00:00.0", "２025-12-01 10:00:00.1", 1700000000],
        ],
        None: [
            "2025-1-2 3:4:5.6",
            "2024-02-29 \t\n10:00:00.5",
            "0001-01-01 00:00:00.0",
        ],
    },
    "passback_params": {
        "missing_passback": [ABSENT, "", {}],
        "bad_passback_syntax": [
            *[{"a": "b"}, 17, " ", "{'a': null}", "{'a': f()}", "{'a':", "{[1]: 2}"],
            *["{'a': 'b\nc'}", "{'a': '\0'}", "(" * 300 + ")" * 300],
            *["{'a': 'b'}'", "{'a': 'b'}'}", "{'a': None'b'}"],
        ],
        "passback_not_dict": ["[1]", "None", "5", "{'a'}", "{'a': 'b'},"],
        "bad_passback_field": [
            "{'oauth_consumer_key': 5}",
            "{'lis_result_sourcedid': b'x'}",
        ],
        None: ["{}", " {}", "{'extra': True,}", "{'a': {'oauth_consumer_key': 5}}"],
    },
}


def validate_texts(spark, texts):
    return validation.judge_raw(
        make_df(spark, make_raw_rows(texts), schema.RAW_RECORD_SCHEMA)
    )


def collect_validated_column(spark, column, texts):
    return [
        row[column] for row in validate_texts(spark, texts).orderBy("src_pos").collect()
    ]


def make_json_records(key, values):
    return [json.dumps(record(**{key: value})) for value in values]


def assert_matches_reference(spark, texts):
    expected = model.validate_raw(make_raw_rows(texts))
    null_defaults = dict.fromkeys(schema.ATTEMPT_COLUMNS)
    assert_rows(validate_texts(spark, texts), [null_defaults | row for row in expected])


@pytest.mark.parametrize("key", REJECT_CASES)
def test_assigns_expected_reject_reason(spark, key):
    cases = [
        (value, reason)
        for reason, values in REJECT_CASES[key].items()
        for value in values
    ]
    values = [value for value, _ in cases]
    reasons = collect_validated_column(
        spark, "reject_reason", make_json_records(key, values)
    )
    assert list(zip(values, reasons, strict=True)) == cases


def test_rejects_input_that_is_not_a_single_json_object(spark):
    valid_json = json.dumps(record())
    texts = [
        None,
        "",
        " ",
        "5",
        "null",
        "[]",
        '"{}"',
        "{'a': 1}",
        f"[{valid_json}]",
        valid_json[:-1],
    ]
    texts += [
        valid_json + suffix for suffix in ("x", "]", ",1", ",1]", "}", valid_json)
    ]
    assert set(collect_validated_column(spark, "reject_reason", texts)) == {
        "not_an_object"
    }


def test_first_failing_rule_sets_reject_reason(spark):
    texts = ["{}", json.dumps(record(lti_user_id=5, is_correct=2, passback_params=""))]
    assert collect_validated_column(spark, "reject_reason", texts) == [
        "missing_user_id",
        "missing_passback",
    ]


def test_duplicate_json_key_uses_last_value(spark):
    body = json.dumps(record())[1:-1]
    texts = [f'{{"lti_user_id": 5, {body}}}', f'{{{body}, "lti_user_\\u0069d": "u2"}}']
    assert collect_validated_column(spark, "user_id", texts) == ["u1", "u2"]


def test_is_correct_is_cast_to_boolean(spark):
    texts = make_json_records(
        "is_correct", [1, 1.0, True, 0, -0.0, False, None, ABSENT]
    )
    assert (
        collect_validated_column(spark, "is_correct", texts)
        == [True] * 3 + [False] * 3 + [None] * 2
    )


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    texts = make_json_records("created_at", ["2025-3-9 2:30:0.25"])
    assert collect_validated_column(spark, "created_at", texts) == [
        datetime(2025, 3, 9, 2, 30, 0, 250000)
    ]


def test_passback_values_are_decoded_without_normalization(spark):
    expected_by_literal = {
        "''": "",
        "' x '": " x ",
        "None": None,
        "'None'": "None",
        "': None'": ": None",
        '"it\'s"': "it's",
        r"u'\x41' 'b'": "Ab",
        r"'🙂'": "🙂",
        r"'\ud83d'": "\N{REPLACEMENT CHARACTER}",
        "'old', 'oauth_consumer_key': 'new'": "new",
        "'old', 'oauth_consumer_key': None": None,
        "'kept', 'note': 'oauth_consumer_key'": "kept",
    }
    texts = make_json_records(
        "passback_params",
        [f"{{'oauth_consumer_key': {s}}}" for s in expected_by_literal],
    )
    assert collect_validated_column(spark, "oauth_consumer_key", texts) == list(
        expected_by_literal.values()
    )


_scalars = (
    st.none()
    | st.booleans()
    | st.integers(-1, 2)
    | st.text("a'\"\\:, {}é\n", max_size=6)
)
_literals = st.dictionaries(
    st.sampled_from([*schema.PASSBACK_FIELDS, "", "x"]), _scalars
).map(repr)
_timestamp_strings = st.from_regex(
    r"20[0-9]{2}(-[0-3]?[0-9]){2}[ \tT]{1,2}([0-6]?[0-9]:){2}[0-6]?[0-9]\.[0-9]{0,7}",
    fullmatch=True,
)
_field_overrides = st.dictionaries(
    st.sampled_from(schema.RECORD_KEYS), _scalars | _timestamp_strings, max_size=1
)


@st.composite
def _corrupted_records(draw):
    def maybe_corrupt(text):
        if draw(st.integers(0, 3)):
            return text
        index = draw(st.integers(0, len(text)))
        return (
            text[:index] + draw(st.sampled_from(["", *"\"',]} \\"])) + text[index + 1 :]
        )

    overrides = {"passback_params": maybe_corrupt(draw(_literals))}
    overrides |= draw(_field_overrides)
    return maybe_corrupt(json.dumps(record(**overrides)))


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(_corrupted_records(), min_size=80, max_size=80),
    st.lists(_timestamp_strings, min_size=30),
)
def test_validation_matches_reference_model_on_generated_records(
    spark, texts, timestamps
):
    assert_matches_reference(spark, texts + make_json_records("created_at", timestamps))


def test_every_record_is_either_valid_or_quarantined(spark, any_data):
    expected = model.validate_raw(read(any_data, "raw_attempts"))
    assert_rows(
        records.validate_attempts(spark, any_data), model.filter_valid(expected)
    )
    rejected_rows = [row for row in expected if row["reject_reason"]]
    assert_rows(records.quarantine_rejects(spark, any_data), rejected_rows)


def test_run_summary(spark, any_data):
    expected = model.validate_raw(read(any_data, "raw_attempts"))
    batches = model.group_by_key(expected, lambda row: row["batch_date"])
    counts = [
        (batch, len(rows), len(model.filter_valid(rows)))
        for batch, rows in batches.items()
    ]
    assert_rows(
        records.run_summary(spark, any_data),
        [(*row, row[1] - row[2]) for row in counts],
    )


def load_json_objects(data_dir):
    parsed = [
        (row, model.parse_json(row["raw"])) for row in read(data_dir, "raw_attempts")
    ]
    return [(row, payload) for row, payload in parsed if isinstance(payload, dict)]


def test_passback_is_parsed_independently_of_other_fields(spark, any_data):
    expected = [
        row | model.parse_passback(payload["passback_params"])
        for row, payload in load_json_objects(any_data)
        if isinstance(payload.get("passback_params"), str)
    ]
    assert_rows(records.parse_passback(spark, any_data), expected)
    valid_rows = [row for row in expected if row["status"] == "ok"]
    assert_rows(records.passback_fields(spark, any_data), valid_rows)


def test_schema_drift(spark, any_data):
    entries = [
        (key, model.json_type(value), row["batch_date"])
        for row, payload in load_json_objects(any_data)
        for key, value in payload.items()
    ]
    expected = [
        (
            key,
            json_type,
            len(group),
            min(group)[2],
            max(group)[2],
            key in schema.RECORD_KEYS,
        )
        for (key, json_type), group in model.group_by_key(
            entries, lambda entry: entry[:2]
        ).items()
    ]
    assert_rows(records.raw_schema_drift(spark, any_data), expected)


def test_replay_recovers_exactly_the_repairable_records(spark, any_data):
    expected = [
        row | model.judge(model.repair_record(payload)) | model.judge(payload)
        for row, payload in load_json_objects(any_data)
        if model.judge(payload)["reject_reason"]
        and not model.judge(model.repair_record(payload))["reject_reason"]
    ]
    assert_rows(records.replay_quarantine(spark, any_data), expected)


def test_replay_keeps_unrepairable_records_quarantined_and_is_idempotent(spark, lake):
    texts = make_json_records("attempt_type", [" RUN ", "draft", "run"])
    quarantine.quarantine_rejects(
        make_df(spark, make_raw_rows(texts), schema.RAW_RECORD_SCHEMA), lake
    )
    for _ in range(2):
        quarantine.replay_quarantine(lake.quarantine, lake.recovered)
        assert_rows(
            lake.recovered.read().select("src_pos", "attempt_type"), [(0, "run")]
        )
        assert_rows(lake.quarantine.read().select("src_pos", "raw"), [(1, texts[1])])


def test_rerun_overwrites_rejects_only_for_its_own_batches(spark, lake):
    def quarantine_and_count(texts, day):
        rows = make_raw_rows(texts, date(2025, 12, day))
        quarantine.quarantine_rejects(
            make_df(spark, rows, schema.RAW_RECORD_SCHEMA), lake
        )
        return Counter(row.batch_date.day for row in lake.quarantine.read().collect())

    assert quarantine_and_count(["1", "2"], day=1) == {1: 2}
    assert quarantine_and_count(["3"], day=2) == {1: 2, 2: 1}
    assert quarantine_and_count(["1"], day=1) == {1: 1, 2: 1}
    assert quarantine_and_count([json.dumps(record())], day=2) == {1: 1}


PREDICATES_BY_CHECK = {
    records.check_required: lambda payload: not all(
        payload.get(key) for key in schema.RECORD_KEYS if key != "is_correct"
    ),
    records.check_user_id_type: lambda payload: not isinstance(
        payload.get("lti_user_id", ""), str
    ),
    records.check_is_correct: lambda payload: payload.get("is_correct")
    not in [None, False, True],
    records.check_attempt_type: lambda payload: (
        payload.get("attempt_type") not in [None, "run", "submit"]
    ),
    records.check_passback_fields: lambda payload: (
        model.parse_passback(payload.get("passback_params"))["status"] == "bad_field"
    ),
}


@pytest.mark.parametrize("query", PREDICATES_BY_CHECK, ids=lambda query: query.__name__)
def test_individual_rule_is_checked_even_if_earlier_rule_fails(
    spark, awkward_data, query
):
    expected = [
        row
        for row, payload in load_json_objects(awkward_data)
        if PREDICATES_BY_CHECK[query](payload)
    ]
    assert expected
    assert_rows(query(spark, awkward_data).drop("broken_rule"), expected)


def test_joined_step_outputs_match_validated_attempts(spark, awkward_data):
    expected = model.filter_valid(
        model.validate_raw(read(awkward_data, "raw_attempts"))
    )
    assert_rows(records.attempt_columns(spark, awkward_data), expected)
    joined_df = (
        records.validate_attempts(spark, awkward_data)
        .select("src_pos")
        .join(records.extract_fields(spark, awkward_data), "src_pos")
        .join(records.parse_created_at(spark, awkward_data), "src_pos")
        .join(records.correctness_flag(spark, awkward_data), "src_pos")
        .selectExpr(
            "src_pos", "lti_user_id_text as user_id", "is_correct", "created_at"
        )
    )
    assert_rows(joined_df, expected)
