"""Extract records from the API and from saved API responses."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when, zeroifnull

from attemptlake.operators.responses import REQUEST, decode_all, is_usable
from attemptlake.parallel import side_by_side
from attemptlake.sinks.lake import Lake
from attemptlake.sinks.tables import COMMIT_COLUMN
from attemptlake.sources.api import ApiAccess, Transport, with_formatted_bounds
from attemptlake.workspace import ScratchDir, checkpoint_df

log = logging.getLogger(__name__)

_REQUEST_PARAM_COLUMNS = ["client", "start_text", "end_text"]


@dataclass(frozen=True)
class ExtractResult:
    """An extract's per-request outcomes and the number of requests with no usable response."""

    outcomes: DataFrame
    unanswered_cnt: int


def extract(
    requests: DataFrame, transport: Transport, config: ApiAccess, lake: Lake
) -> ExtractResult:
    """Send the requests and write their responses, records and outcomes to the lake.

    Requests that succeeded in an earlier extract are skipped, since the daily job would
    double-count their records. Responses are persisted first and read back, so no later step calls
    the API again, and an extract interrupted after that write is completed by the next one.
    """
    requests = requests.select(*REQUEST)
    is_missing_param = (
        "client is null or client = '' or range_start is null or range_end is null"
    )
    if not requests.filter(is_missing_param).isEmpty():
        raise ValueError("the client, the start and the end must not be empty")
    for commit in sorted({*lake.responses.commits()} - {*lake.requests.commits()}):
        _publish_responses(commit, lake)

    unique_requests = with_formatted_bounds(requests.distinct())
    succeeded = lake.requests.read().filter("response_id is not null")
    pending = unique_requests.join(succeeded, _REQUEST_PARAM_COLUMNS, "anti").select(
        *REQUEST
    )
    unanswered_cnt = _publish_responses(
        lake.responses.write(transport.send(pending, config)), lake
    )

    latest = max_by(
        struct("try_cnt", "response_id", "record_cnt"), COMMIT_COLUMN
    ).alias("latest")
    history = lake.requests.read_commits(lake.requests.commits()).join(
        unique_requests, _REQUEST_PARAM_COLUMNS, "semi"
    )
    outcomes = (
        history.groupBy(*_REQUEST_PARAM_COLUMNS)
        .agg(latest)
        .select(*_REQUEST_PARAM_COLUMNS, "latest.*")
    )
    return ExtractResult(outcomes, unanswered_cnt)


def _publish_responses(commit: int, lake: Lake) -> int:
    """Parse a commit's responses once, then publish the records followed by the request outcomes.

    Returns the number of requests with no usable response.
    """
    with ScratchDir(lake.spark) as scratch:
        responses = lake.responses.read_commit(commit)
        decoded = scratch.keep(decode_all(responses, ["response_id", *REQUEST]))
        outcomes, _ = side_by_side(
            lake.spark,
            lambda: scratch.keep(_aggregate_request_outcomes(decoded)),
            lambda: lake.records.write_once(decoded.filter("pos is not null"), commit),
        )
        unanswered_cnt = outcomes.filter("response_id is null").count()
        metadata = {"complete": not unanswered_cnt, "unanswered_cnt": unanswered_cnt}
        lake.requests.write(with_formatted_bounds(outcomes), commit, metadata)
    if unanswered_cnt:
        log.warning(
            "extract %d is incomplete: %d requests unanswered", commit, unanswered_cnt
        )
    return unanswered_cnt


def _aggregate_request_outcomes(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy(*REQUEST).agg(
        count_if(zeroifnull("pos") <= 1).alias("try_cnt"),
        F.max(when(is_usable(), col("response_id"))).alias("response_id"),
        F.max(when(is_usable(), zeroifnull("pos"))).cast("bigint").alias("record_cnt"),
    )


def decode_saved_responses(responses: DataFrame, lake: Lake) -> DataFrame:
    """Return records from usable responses. Unusable ones are quarantined, not treated as empty."""
    unusable_response = when(~is_usable(), struct(*responses.columns)).alias("refused")
    decoded = checkpoint_df(decode_all(responses, ["response_id", unusable_response]))
    lake.unusable_responses.upsert(
        decoded.filter(~is_usable()).select("refused.*", "outcome")
    )
    return decoded.filter("pos is not null").drop("refused", "outcome")
