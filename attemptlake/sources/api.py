"""Attempts API client: splits a time range into requests and provides transports to send them."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attemptlake import schema
from attemptlake.functions import clock
from attemptlake.functions.json_text import is_json_array
from attemptlake.operators.ordered import assign_row_numbers
from attemptlake.operators.responses import (
    FIRST_ERROR_STATUS,
    REQUEST,
    is_usable,
    judge_responses,
    near_requests,
)
from attemptlake.operators.salting import with_group_min
from attemptlake.workspace import checkpoint_df

TIMEOUT = timedelta(seconds=180)
REDACTED = "***"

# Takes the URL, query parameters and timeout in seconds; returns the status code and body.
HttpGet = Callable[[str, Mapping[str, str], float], tuple[int, str]]


@dataclass(frozen=True)
class ApiAccess:
    """API settings: a shared or per-client ``client_key``, and the request timeout."""

    client_key: str | Mapping[str, str] = field(repr=False)
    timeout: timedelta = TIMEOUT

    def __post_init__(self) -> None:
        keys = self.client_key
        if not keys or (isinstance(keys, Mapping) and not all(keys.values())):
            raise ValueError("the client key must not be empty")

    def key_of(self, client: str) -> str:
        """Return the API key for a client."""
        return (
            self.client_key
            if isinstance(self.client_key, str)
            else self.client_key[client]
        )


class Transport(Protocol):
    """Interface for sending requests to the API."""

    def send(self, requests: DataFrame, config: ApiAccess) -> DataFrame:
        """Try each request until a response is usable or retries run out; return all responses."""


def build_range_requests(
    spark: SparkSession,
    clients: Sequence[str],
    start: datetime,
    end: datetime,
    window_size: timedelta = clock.HOUR,
) -> DataFrame:
    """Build one request per client and window from ``start`` to ``end``, with inclusive bounds."""
    if not (clients and all(clients) and start and end):
        raise ValueError("the client, the start and the end must not be empty")
    if end < start or window_size < clock.MICROSECOND:
        raise ValueError("the range and its slices must have a positive length")
    window_start = clock.timestamp_ntz_literal(start) + clock.interval(
        window_size
    ) * col("id")
    window_end = window_start + clock.interval(window_size - clock.MICROSECOND)
    return spark.range((end - start) // window_size + 1).select(
        explode(lit(list(clients))).alias("client"),
        window_start.alias("range_start"),
        least(window_end, clock.timestamp_ntz_literal(end)).alias("range_end"),
    )


def with_formatted_bounds(requests: DataFrame) -> DataFrame:
    """Add ``start_text`` and ``end_text``, the range bounds in the API's time format."""
    return requests.withColumns(
        {
            f"{bound}_text": clock.format_api_time(col(f"range_{bound}"))
            for bound in ("start", "end")
        }
    )


def http_get(
    url: str, parameters: Mapping[str, str], timeout: float
) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    request_url = (
        f"{url}{'&' if '?' in url else '?'}{urllib.parse.urlencode(parameters)}"
    )
    try:
        response = urllib.request.urlopen(request_url, timeout=timeout)
    except urllib.error.HTTPError as exc:
        response = exc
    with response:
        return response.status, response.read().decode("utf-8-sig", "replace")


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, with concurrency limited to ``connections``.

    Task retries are safe: requests are read-only, and the loader skips existing attempts.
    """

    url: str
    max_tries: int = 3
    first_pause: timedelta = timedelta(seconds=2)
    connections: int = 16
    get: HttpGet = http_get

    def send(self, requests: DataFrame, config: ApiAccess) -> DataFrame:
        """Send the requests. Response ids are timestamp-based, so they increase across extracts."""
        spark_schema = StructType.fromDDL(schema.API_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(spark_schema)
        first_id = time.time_ns() // 1000

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    response_id = first_id + request["request_no"] * self.max_tries
                    for try_no, response in enumerate(self._answers(request, config)):
                        row = request | response | {"response_id": response_id + try_no}
                        yield pa.RecordBatch.from_pylist([row], arrow_schema)

        order_by = ["range_start", "client", "range_end"]
        numbered_df, _ = assign_row_numbers(
            with_formatted_bounds(requests), order_by, "request_no", first=0
        )
        return numbered_df.repartition(self.connections, "request_no").mapInArrow(
            fetch, spark_schema
        )

    def _answers(self, request: dict, config: ApiAccess) -> Iterator[dict]:
        api_key = config.key_of(request["client"])
        parameters = {
            "client": request["client"],
            "client_key": api_key,
            "start": request["start_text"],
            "end": request["end_text"],
        }
        for try_no in range(self.max_tries):
            if try_no:
                time.sleep(self.first_pause.total_seconds() * 2 ** (try_no - 1))
            response = {"fetched_at": datetime.now()}
            try:
                status, body = self.get(
                    self.url, parameters, config.timeout.total_seconds()
                )
            except (OSError, http.client.HTTPException):
                yield response
                continue
            except Exception as exc:
                # Exception messages often include the URL, which contains the API key.
                raise RuntimeError(_redact(repr(exc), api_key)) from None
            if status < FIRST_ERROR_STATUS and is_json_array(body):
                yield response | {"http_status": status, "body": body}
                return
            yield response | {"http_status": status, "body": _redact(body, api_key)}


@dataclass(frozen=True)
class ReplayTransport:
    """Replays saved responses: each try of a request gets its next recorded response."""

    recorded: DataFrame

    def send(self, requests: DataFrame, config: ApiAccess) -> DataFrame:
        """Return the recorded responses. Timeouts replay immediately, and no API key is needed."""
        candidates_df = near_requests(self.recorded, requests)
        usable_id = when(is_usable(), col("response_id")).alias("usable_id")
        responses_df = judge_responses(candidates_df).select(
            *REQUEST, "response_id", usable_id
        )
        matched_df = checkpoint_df(responses_df).join(requests, REQUEST, "semi")
        replayed_df = with_group_min(
            matched_df, REQUEST, "last_id", col("usable_id"), ["response_id"]
        )
        replayed_df = replayed_df.where("last_id is null or response_id <= last_id")
        return candidates_df.join(replayed_df, "response_id", "semi")


def _redact(text: str, api_key: str) -> str:
    return text.replace(api_key, REDACTED).replace(
        urllib.parse.quote_plus(api_key), REDACTED
    )
