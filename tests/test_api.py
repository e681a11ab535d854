"""Tests for API extraction. No network requests are made; the URL and API key are fake."""

import io
import json
import subprocess
import sys
import urllib.error
import urllib.parse
from datetime import timedelta

import pytest
from pyspark import cloudpickle

from attemptlake import schema
from attemptlake.plans.extract import extract
from attemptlake.queries import extraction
from attemptlake.sinks.tables import CommitTable
from attemptlake.sources import api
from tests.support import datasets, model
from tests.support.compare import assert_rows
from tests.support.datasets import TICK, at

URL = "https://api.example/attempts"
API_KEY = "made-up key&1"
ACCESS = api.ApiAccess(API_KEY)
START = at("2025-03-09 01:00")
END = at("2025-03-09 03:30") - TICK


def requests(spark, clients=("site",)):
    return api.build_range_requests(spark, clients, START, END)


def transport(get):
    return api.HttpTransport(URL, first_pause=timedelta(0), connections=2, get=get)


def test_requests_each_slice_with_bounds_key_and_timeout(spark, lake):
    def echo_get(url, params, timeout):
        return 200, json.dumps([[url, *params.values(), timeout]])

    keys = {"one": "made-up-1", "two": "made-up-2"}
    result = extract(
        requests(spark, list(keys)), transport(echo_get), api.ApiAccess(keys), lake
    )
    bounds = [
        ("01:00:00", "01:59:59"),
        ("02:00:00", "02:59:59"),
        ("03:00:00", "03:29:59"),
    ]
    assert sorted(json.loads(row.raw) for row in lake.records.read().collect()) == [
        [
            URL,
            client,
            key,
            f"2025-03-09 {start}.000000",
            f"2025-03-09 {end}.999999",
            180,
        ]
        for client, key in keys.items()
        for start, end in bounds
    ]
    assert result.unanswered_cnt == 0
    assert lake.requests.note()["complete"]


def test_retries_stop_on_success_and_rerun_fetches_only_failed_requests(spark, lake):
    responses_by_hour = {
        "01": [(200, "[1, 2]"), (200, "[3]")],
        "02": [None, (200, "[1] and more"), (200, "[]")],
        "03": [(500, "[1]"), (200, "{}"), (200, "[NaN]")],
    }

    def fake_get(url, params, timeout):
        if response := responses_by_hour[params["start"][11:13]].pop(0):
            return response
        raise TimeoutError

    summary_exprs = ["substr(start_text, 12, 2)", "try_cnt", "record_cnt"]
    result = extract(requests(spark), transport(fake_get), ACCESS, lake)
    assert_rows(
        result.outcomes.selectExpr(*summary_exprs),
        [("01", 1, 2), ("02", 3, 0), ("03", 3, None)],
    )
    assert lake.requests.note() == {"complete": False, "unanswered_cnt": 1}

    result = extract(requests(spark), transport(lambda *_: (200, "[4]")), ACCESS, lake)
    assert_rows(
        result.outcomes.selectExpr(*summary_exprs),
        [("01", 1, 2), ("02", 3, 0), ("03", 1, 1)],
    )
    assert lake.requests.note()["complete"]
    sorted_df = lake.records.read().orderBy("response_id", "pos")
    assert [row.raw for row in sorted_df.collect()] == ["1", "2", "4"]
    assert lake.responses.read().select("response_id").distinct().count() == 8


@pytest.mark.parametrize("last_written", ["responses", "records", "requests"])
def test_extract_recovers_from_crash_after_any_write(
    spark, lake, monkeypatch, last_written
):
    responses = [([1, 2], 200, (0, 8)), ([3], 500, (8, 16)), ([], 200, (16, 24))]
    rows = [
        datasets.response(response_id, START.date(), body, status, hours=hours)
        for response_id, (body, status, hours) in enumerate(responses)
    ]
    recorded_df = datasets.make_df(spark, rows, schema.API_RESPONSE_SCHEMA)
    original_write = CommitTable.write

    def write_then_fail(table, *args):
        commit = original_write(table, *args)
        if table.folder.path.endswith(last_written):
            raise OSError("machine lost")
        return commit

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(CommitTable, "write", write_then_fail)
        extract(recorded_df, api.ReplayTransport(recorded_df), ACCESS, lake)
    result = extract(recorded_df, api.ReplayTransport(recorded_df), ACCESS, lake)
    assert_rows(lake.records.read(), [(0, 1, "1"), (0, 2, "2")])
    outcomes_df = result.outcomes.select("try_cnt", "response_id", "record_cnt")
    assert_rows(outcomes_df, [(1, 0, 2), (1, None, None), (1, 2, 0)])
    assert lake.requests.note() == {"complete": False, "unanswered_cnt": 1}


def test_redacts_api_key_from_saved_error_responses(spark, lake):
    def forbidden_get(url, params, timeout):
        return 403, f"{params['client_key']} in {urllib.parse.urlencode(params)}"

    extract(requests(spark), transport(forbidden_get), ACCESS, lake)
    assert "made-up" not in str(lake.responses.read().collect()) + repr(ACCESS)


def test_redacts_api_key_from_exceptions(spark, lake):
    def failing_get(url, params, timeout):
        raise ValueError(f"{url}?{urllib.parse.urlencode(params)}")

    with pytest.raises(Exception, match=r"client_key=\*\*\*") as exc_info:
        extract(requests(spark), transport(failing_get), ACCESS, lake)
    assert "made-up" not in str(exc_info.value)
    assert not lake.responses.commits()


@pytest.mark.parametrize("key", ["", None, {}, {"site": ""}])
def test_rejects_empty_api_key(key):
    with pytest.raises(ValueError, match="must not be empty"):
        api.ApiAccess(key)


@pytest.mark.parametrize(
    "arguments",
    [([], START, END), ([""], START, END), (["a"], None, END), (["a"], START, None)],
)
def test_rejects_empty_client_or_bound(spark, arguments):
    with pytest.raises(ValueError, match="must not be empty"):
        api.build_range_requests(spark, *arguments)


def test_sends_no_requests_if_any_client_is_empty(spark, lake):
    rows = [
        datasets.response(1, START.date(), [], client=client) for client in ("site", "")
    ]
    recorded_df = datasets.make_df(spark, rows, schema.API_RESPONSE_SCHEMA)
    with pytest.raises(ValueError, match="must not be empty"):
        extract(recorded_df, api.ReplayTransport(recorded_df), ACCESS, lake)
    assert not lake.responses.commits()


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        body = io.BytesIO(f"{url} {timeout}".encode())
        raise urllib.error.HTTPError(url, 502, "Bad Gateway", None, body)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert api.http_get(URL, {"start": "a b"}, 180) == (502, f"{URL}?start=a+b 180")


def test_transport_deserializes_on_worker_without_package():
    worker_script = """
import pickle, sys
sys.modules["attemptlake"] = None
transport, access = pickle.load(sys.stdin.buffer)
print(transport.get.__name__, access.key_of("site"))
"""
    pickled = cloudpickle.dumps((api.HttpTransport(URL), ACCESS))
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled, timeout=60
    )
    assert output.decode().strip() == f"http_get {API_KEY}"


def test_replay_lands_records_from_first_valid_response_per_request(spark, any_data):
    responses = sorted(
        datasets.read(any_data, "api_responses"), key=lambda row: row["response_id"]
    )
    valid_responses = [
        row for row in responses if model.extract_records(row) is not None
    ]
    responses_by_request = model.group_by_key(valid_responses, model.request_of)
    expected = [
        (first["response_id"], pos)
        for first, *_ in responses_by_request.values()
        for pos, _ in enumerate(model.extract_records(first), 1)
    ]
    assert_rows(extraction.landed_records(spark, any_data).drop("raw"), expected)
