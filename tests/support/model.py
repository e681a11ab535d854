"""Row-by-row reference implementation of the jobs in plain Python."""

from __future__ import annotations

import ast
import json
import re
import warnings
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

from attemptlake.schema import ATTEMPT_KEY, PASSBACK_FIELDS

INVALID_JSON = object()

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d?)-(\d\d?)\s+(\d\d?):(\d\d?):(\d\d?)\.(\d{1,6})", re.ASCII
)


def key_of(row: dict) -> tuple:
    return tuple(row[name] for name in ATTEMPT_KEY)


def request_of(response: dict) -> tuple:
    return response["client"], response["range_start"], response["range_end"]


def group_by_key(rows: Iterable, key: Callable) -> dict:
    """Group rows by key, with the keys in ascending order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items()))


def parse_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def json_type(value) -> str:
    return _JSON_TYPES[type(value)]


def parse_time(text) -> datetime | None:
    try:
        *parts, fraction = _TIMESTAMP_PATTERN.fullmatch(text).groups()
        return datetime(*map(int, parts), int(fraction.ljust(6, "0")))
    except (AttributeError, TypeError, ValueError):
        return None


def parse_passback(text) -> dict:
    fields = dict.fromkeys(PASSBACK_FIELDS)
    try:
        with warnings.catch_warnings(action="ignore"):
            literal = ast.literal_eval(text)
    except (SyntaxError, TypeError, ValueError):
        return {"status": "bad_syntax"} | fields
    if type(literal) is not dict:
        return {"status": "not_dict"} | fields
    values = {name: literal.get(name) for name in fields}
    if {type(value) for value in values.values()} - {str, type(None)}:
        return {"status": "bad_field"} | fields
    return {"status": "ok"} | values


def judge(value) -> dict:
    """Validate a record, returning ``reject_reason`` and, if valid, the attempt columns."""
    if type(value) is not dict:
        return {"reject_reason": "not_an_object"}
    record = defaultdict(lambda: None, value)
    created_at = parse_time(record["created_at"])
    passback = parse_passback(record["passback_params"])
    violations = {
        "missing_user_id": not record["lti_user_id"],
        "missing_attempt_type": not record["attempt_type"],
        "missing_created_at": not record["created_at"],
        "missing_passback": not record["passback_params"],
        "user_id_not_string": type(record["lti_user_id"]) is not str,
        "bad_is_correct": record["is_correct"] not in [None, False, True],
        "bad_attempt_type": record["attempt_type"] not in ["run", "submit"],
        "bad_created_at": created_at is None,
        "bad_passback_syntax": passback["status"] == "bad_syntax",
        "passback_not_dict": passback["status"] == "not_dict",
        "bad_passback_field": passback["status"] == "bad_field",
    }
    if reason := next(filter(violations.get, violations), None):
        return {"reject_reason": reason}
    return passback | {
        "reject_reason": None,
        "user_id": record["lti_user_id"],
        "is_correct": {None: None, 0: False, 1: True}[record["is_correct"]],
        "attempt_type": record["attempt_type"],
        "created_at": created_at,
    }


def validate_raw(raw_rows: Iterable[dict]) -> list[dict]:
    return [row | judge(parse_json(row["raw"])) for row in raw_rows]


def filter_valid(validated_rows: Iterable[dict]) -> list[dict]:
    return [row for row in validated_rows if not row["reject_reason"]]


def repair_record(value: dict) -> dict:
    value = dict(value)
    if type(attempt_type := value.get("attempt_type")) is str:
        value["attempt_type"] = attempt_type.strip(" ").encode().lower().decode()
    if value.get("is_correct") in ["0", "1"]:
        value["is_correct"] = int(value["is_correct"])
    if type(created_at := value.get("created_at")) is str:
        created_at = (
            f"{created_at[:10]} {created_at[11:]}"
            if created_at[10:11] == "T"
            else created_at
        )
        value["created_at"] = created_at if "." in created_at else f"{created_at}.0"
    return value


def extract_records(response: dict) -> list | None:
    """Return the records of a successful response with a JSON array body, otherwise None."""
    body = parse_json(response["body"])
    status = response["http_status"]
    return body if status is not None and status < 400 and type(body) is list else None


def fits_user_id_limit(attempts: Iterable[dict]) -> bool:
    return all(len(row["user_id"]) <= 32 for row in attempts)


class Table:
    """In-memory table that inserts one row at a time and skips duplicate attempt keys."""

    def __init__(self, history: list[dict]):
        self.keys = set(map(key_of, history))
        self.last_id = max((row["id"] for row in history), default=0)
        self.added = []

    def insert(self, row: dict) -> bool:
        if key_of(row) in self.keys:
            return False
        self.keys.add(key_of(row))
        self.last_id += 1
        self.added.append(row | {"id": self.last_id})
        return True


def run_daily_jobs(responses: list[dict], table: Table, report_rows: int) -> list[dict]:
    """Run the daily job for each requested day in order and return the run summaries."""
    summaries = []
    sorted_responses = sorted(responses, key=lambda row: row["response_id"])
    for day, day_responses in group_by_key(
        sorted_responses, lambda row: row["range_start"].date()
    ).items():
        requests = group_by_key(day_responses, request_of)
        status = "extract_failed"
        records = []
        inserted_cnt = 0
        if all(
            any(extract_records(row) is not None for row in rows)
            for rows in requests.values()
        ):
            records = [
                judge(element)
                for row in day_responses
                for element in extract_records(row) or []
            ]
            status = (
                "success"
                if fits_user_id_limit(filter_valid(records))
                else "load_failed"
            )
        attempts = filter_valid(records)
        if status == "success" and attempts:
            inserted_cnt = sum(map(table.insert, attempts))
            days = [row["created_at"].date() for row in attempts]
            report_rows += (max(days) - min(days)).days + 1
        summaries.append(
            {
                "dt": day,
                "status": status,
                "received_cnt": len(records),
                "processed_cnt": len(attempts),
                "skipped_cnt": len(records) - len(attempts),
                "inserted_cnt": inserted_cnt,
                "report_rows": report_rows,
                "stored_cnt": len(table.keys),
            }
        )
    return summaries
