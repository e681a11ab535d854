"""Test data builders. All IDs, tokens, addresses and malformed texts are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from attemptlake import schema
from tests.support import model

TABLE_SCHEMAS = {
    "attempts": schema.STORED_ATTEMPT_SCHEMA,
    "staged_attempts": schema.STAGED_ATTEMPT_SCHEMA,
    "raw_attempts": schema.RAW_RECORD_SCHEMA,
    "api_responses": schema.API_RESPONSE_SCHEMA,
    "report_sheet": schema.SHEET_ROW_SCHEMA,
    "skill_tags": schema.SKILL_TAG_SCHEMA,
}
ABSENT = object()
TICK = timedelta(microseconds=1)
LONG_ID = "x" * 33
CONSTRAINT_VIOLATIONS = [{"user_id": LONG_ID}, {"user_id": None}, {"attempt_type": "x"}]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Mapping], schema_ddl: str) -> pa.Table:
    fields = [column.split() for column in schema_ddl.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def write(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema_ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_attempt(
    user, event_time, kind="submit", verdict=None, block="b1", **overrides
) -> dict:
    return {
        "user_id": user,
        "oauth_consumer_key": None,
        "lis_result_sourcedid": block,
        "lis_outcome_service_url": None,
        "is_correct": verdict,
        "attempt_type": kind,
        "created_at": at(event_time),
    } | overrides


def stored(attempts: Iterable[dict]) -> list[dict]:
    return [{"id": row_id} | row for row_id, row in enumerate(attempts, 1)]


def staged(attempts: Iterable[dict]) -> list[dict]:
    """Build staged rows in input order; ``received_at`` defaults to ``created_at``."""
    rows = enumerate({"received_at": row["created_at"]} | row for row in attempts)
    return [
        {"src_pos": i, "batch_date": row["received_at"].date()} | row for i, row in rows
    ]


def record(**overrides) -> dict:
    """Build a valid API record and apply overrides, omitting keys set to ``ABSENT``."""
    defaults = {
        "lti_user_id": "u1",
        "attempt_type": "submit",
        "is_correct": 1,
        "created_at": "2025-12-01 10:00:00.123456",
        "passback_params": "{'oauth_consumer_key': 'c1', 'lis_result_sourcedid': 'b1'}",
    }
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def make_raw_rows(
    texts: Iterable[str | None], batch_date: date = date(2025, 12, 1)
) -> list[dict]:
    metadata = {
        "batch_date": batch_date,
        "received_at": datetime.combine(batch_date, time(12)),
    }
    return [{"src_pos": i, "raw": text} | metadata for i, text in enumerate(texts)]


def response(response_id, day, body, status=200, client="site", hours=(0, 24)) -> dict:
    midnight = datetime.combine(day, time.min)
    return {
        "response_id": response_id,
        "client": client,
        "range_start": midnight + timedelta(hours=hours[0]),
        "range_end": midnight + timedelta(hours=hours[1]) - TICK,
        "fetched_at": midnight + timedelta(hours=31),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


_USERS = ["demo"] * 6 + ["ann", "Ann", "ann ", " ", "é", "é", "～", "🙂" * 32]
_BLOCKS = ["b1"] * 4 + [
    "B1",
    "b1 ",
    " ",
    "блок",
    "it's",
    "～",
    "🙂",
    "b2",
    "b3",
    "",
    None,
]
_CLIENTS = ["c1", "c1", "C1", "", None]
_URLS = ["https://lms.example/grade", "https://lms.example/" + "é" * 2000, "", None]
# Gaps between attempts at and just above every threshold the jobs use.
_ATTEMPT_GAPS = [timedelta(seconds=3)] * 14 + [
    timedelta(minutes=minutes) + ticks * TICK
    for minutes in (0, 1, 10, 30)
    for ticks in (0, 0, 1)
]
_ARRIVAL_DELAYS = [timedelta(seconds=5)] * 12 + [
    timedelta(hours=hours) - ticks * TICK
    for hours in (-30, 0, 7, 200)
    for ticks in (0, 1)
]
# Start times for sessions that span hour, day, week and month boundaries and both DST transitions.
_START_TIMES = [
    "2025-03-09 01:59:30",
    "2025-09-30 23:59:00",
    "2025-10-31 23:59:45",
    "2025-11-02 00:59:30",
    "2025-11-09 23:59:51",
    "2025-11-16 23:30:00",
    "2025-11-30 12:59:54",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with many ties, boundary values, duplicates, nulls and unusual text."""
    rng = random.Random(seed)
    history = (
        _generate_sessions(rng, [at(start) for start in _START_TIMES])
        + _generate_synchronized_attempts()
    )
    history = list({model.key_of(row): row for row in history}.values())
    rng.shuffle(history)
    staged_rows = _generate_staged_attempts(rng, history)
    texts = [_serialize_raw_record(rng, row) for row in staged_rows]
    return {
        "attempts": [row | {"id": 7 * row["id"]} for row in stored(history)],
        "staged_attempts": staged_rows,
        "raw_attempts": [
            row | {"raw": text} for row, text in zip(staged_rows, texts, strict=True)
        ],
        "api_responses": _generate_responses(rng, texts),
        "report_sheet": _generate_sheet_rows(),
    }


def _generate_sessions(rng: random.Random, start_times: list[datetime]) -> list[dict]:
    rows = []
    for start in start_times:
        for user in rng.sample(_USERS, 6):
            event_time, block = start, rng.choice(_BLOCKS)
            for _ in range(rng.randint(1, 45)):
                block = rng.choice(_BLOCKS) if rng.random() < 0.2 else block
                attempt_type = rng.choice(["run", "submit", "submit", "submit"])
                rows.append(
                    _add_attempt_details(
                        rng, make_attempt(user, event_time, attempt_type, block=block)
                    )
                )
                event_time += rng.choice(_ATTEMPT_GAPS)
    return rows


def _add_attempt_details(rng: random.Random, row: dict) -> dict:
    return row | {
        "is_correct": rng.choice([True, False, False, False, None]),
        "oauth_consumer_key": rng.choice(_CLIENTS),
        "lis_outcome_service_url": rng.choice(_URLS),
    }


def _generate_synchronized_attempts() -> list[dict]:
    """Generate attempts by students exactly one minute apart, plus one just outside that window."""
    lags = {f"chain{7 * i % 9}": timedelta(minutes=i) for i in range(9)}
    lags["slow"] = timedelta(minutes=9) + TICK
    return [
        make_attempt(
            user, at(f"2025-10-1{i} 08:57:30") + lag, verdict=True, block=f"exam{i}"
        )
        for user, lag in lags.items()
        for i in range(4)
    ]


def _generate_staged_attempts(rng: random.Random, history: list[dict]) -> list[dict]:
    start_times = [at(f"2025-12-0{day} 23:59:30") for day in (1, 2, 6, 7)]
    new_rows = _generate_sessions(rng, start_times)
    existing_rows = [row for row in history if row["created_at"] > at("2025-11-15")]
    duplicates = (
        rng.sample(new_rows, 60) + rng.sample(existing_rows, 40) + new_rows[:1] * 150
    )
    rows = new_rows + [
        rng.choice([row, _add_attempt_details(rng, row)]) for row in duplicates
    ]
    rows = [
        row | {"received_at": row["created_at"] + rng.choice(_ARRIVAL_DELAYS)}
        for row in rows
    ]
    rows += [
        make_attempt(
            LONG_ID, "2025-12-02 10:00:00", received_at=at("2025-12-02 10:00:00")
        ),
        make_attempt(
            "late", "2025-12-01 10:00:00", received_at=at("2025-12-02 07:00:00")
        ),
        make_attempt(
            "just", "2025-12-01 10:00:00", received_at=at("2025-12-02 07:00:00") - TICK
        ),
        make_attempt(
            "dst", "2025-03-09 02:30:00", received_at=at("2025-03-09 02:45:00")
        ),
    ]
    rows.sort(
        key=lambda row: row["received_at"] + timedelta(hours=30 * rng.random() ** 8)
    )
    return [row | {"src_pos": (row["src_pos"] - 20) ** 5} for row in staged(rows)]


def _serialize_raw_record(rng: random.Random, row: dict) -> str | None:
    passback = repr({name: row[name] for name in schema.PASSBACK_FIELDS})
    created_at = row["created_at"].isoformat(" ", "microseconds")
    base_record = record(
        lti_user_id=row["user_id"],
        attempt_type=row["attempt_type"],
        is_correct=row["is_correct"],
        created_at=created_at,
        passback_params=passback,
    )
    if row["user_id"] == LONG_ID or rng.random() < 0.7:
        return json.dumps(base_record, ensure_ascii=rng.random() < 0.5)
    mutations = [
        {"lti_user_id": rng.choice([None, 0, "", 5, ["u"]])},
        {"attempt_type": rng.choice([" Submit ", "RUN", "ſubmit", "", 1])},
        {"is_correct": rng.choice(["1", "0", 2, 1.0, []])},
        {
            "created_at": rng.choice(
                [
                    created_at.replace(" ", "T"),
                    created_at[:19],
                    created_at.replace(" ", "\t "),
                ]
            )
        },
        {
            "passback_params": rng.choice(
                [f" {passback}", passback[:-1], "[1]", "", {"a": 1}]
            )
        },
        {"passback_params": "{'oauth_consumer_key': 5}", "Extra": {"nested": 1}},
    ]
    text = json.dumps(
        base_record | rng.choice(mutations) | rng.choice([{}, {}, *mutations])
    )
    return rng.choice([text] * 8 + [text[:-9], f"{text} x", "7", "null", "[]", None])


def _generate_responses(rng: random.Random, texts: list[str | None]) -> list[dict]:
    elements = (
        text for text in texts if model.parse_json(text) is not model.INVALID_JSON
    )
    days = [date(2025, 11, 29) + timedelta(days=i) for i in range(7)]
    failures = [
        (None, None),
        (500, "[1]"),
        (200, ""),
        (200, "[1] [2]"),
        (200, "{}"),
        (399, "["),
    ]
    rows = []
    for day in days:
        for client, hours in [
            ("a", (0, 12)),
            ("a", (12, 24)),
            ("a", (6, 8)),
            ("A", (3, 20)),
        ]:
            responses = rng.sample(failures, rng.choice([0, 0, 1, 2]))
            for _ in range(rng.choice([1, 1, 2])):
                body_elements = [
                    next(elements, "7") for _ in range(rng.choice([0, 20, 35]))
                ]
                responses.append((200, f" [{', '.join(body_elements)}]\n"))
            if day == days[4] and hours[0] in (0, 3):
                responses = failures
            rows += [
                response(0, day, body, status, client, hours)
                for status, body in responses
            ]
    rows.append(
        response(0, days[5], [record(lti_user_id=LONG_ID), record()], client="b")
    )
    rows.append(response(0, days[6], [], client="backwards", hours=(5, 4)))
    rows.append(response(0, date(2025, 3, 9), [], client="A", hours=(2, 3)))
    return [row | {"response_id": 3**i % 2**61} for i, row in enumerate(rows)]


def _generate_sheet_rows() -> list[dict]:
    days = [
        "2025-11-27",
        "2025-11-27",
        "2025-12-01",
        "2025-12-04",
        "2025-12-20",
        "2025-02-30",
    ]
    malformed_dates = [
        "2025-11-26 ",
        "2025-1-5",
        "26.11.2025",
        'a, "quoted"\nnote',
        "",
        None,
    ]
    return [
        {
            "row_no": 2 * i,
            "created_at": text,
            "total_attempts": i,
            "success_rate": i / 8,
        }
        for i, text in enumerate(days + malformed_dates, 1)
    ]
