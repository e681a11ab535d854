"""Queries that extract records from saved API responses and report on API health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from attemptlake.functions import clock
from attemptlake.operators import responses
from attemptlake.operators.calendar import ALL_DAYS, DayRange
from attemptlake.plans import extract
from attemptlake.queries.common import EXTRACT_DAYS, create_empty_lake
from attemptlake.sinks.lake import Lake
from attemptlake.sources.api import ApiAccess, ReplayTransport
from attemptlake.sources.tables import read_responses

# Replaying saved responses requires no authentication.
_REPLAY_ACCESS = ApiAccess(client_key="unused")

_CLASSIFIED_RESPONSES_SQL = """(
    select *, outcome in ('ok', 'empty') as usable,
           case when outcome in ('ok', 'empty') then json_array_length(body)::bigint end as records
    from (
        select *, case when http_status is null then 'timeout'
                       when http_status >= 400 then 'http_error'
                       when body is null or not json_valid(body) then 'malformed'
                       when json_type(body) <> 'ARRAY' then 'not_array'
                       when json_array_length(body) = 0 then 'empty'
                       else 'ok' end as outcome
        from api_responses)
)"""


def extract_time_range(
    spark: SparkSession, data_dir: str, days: DayRange = EXTRACT_DAYS
) -> DataFrame:
    """Extract a range in small requests by replaying saved responses, and return the outcomes."""
    return _replay_extract(spark, data_dir, days).requests.read()


REQUEST_OUTCOMES_SQL = f"""
with tries as (
    select *, min(response_id) filter (usable)
              over (partition by client, range_start, range_end) as first_usable
    from {_CLASSIFIED_RESPONSES_SQL}
    where range_start >= '{EXTRACT_DAYS.start}' and range_end <= '{EXTRACT_DAYS.end}')
select client,
       strftime(range_start, '%Y-%m-%d %H:%M:%S.%f') as start_text,
       strftime(range_end, '%Y-%m-%d %H:%M:%S.%f') as end_text,
       count(*) filter (first_usable is null or tries.response_id <= first_usable) as try_cnt,
       first_usable as response_id,
       max(records) filter (tries.response_id = first_usable) as record_cnt
from tries group by client, range_start, range_end, first_usable
"""


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all saved requests and return the records written to the lake."""
    return _replay_extract(spark, data_dir, ALL_DAYS).records.read()


def _replay_extract(spark: SparkSession, data_dir: str, days: DayRange) -> Lake:
    saved_responses = read_responses(spark, data_dir)
    requests = saved_responses.filter(
        (col("range_start") >= clock.timestamp_ntz_literal(days.start))
        & (col("range_end") <= clock.timestamp_ntz_literal(days.end))
    )
    lake = create_empty_lake(spark)
    extract.extract(requests, ReplayTransport(saved_responses), _REPLAY_ACCESS, lake)
    return lake


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode usable responses into records and quarantine the unusable ones."""
    return extract.decode_saved_responses(
        read_responses(spark, data_dir), create_empty_lake(spark)
    )


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response ID, position and raw text of each record in the usable responses."""
    records = responses.decode_responses(read_responses(spark, data_dir))
    return records.select("response_id", "pos", "raw")


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by client, day and outcome, such as timeout, HTTP error or malformed body."""
    return responses.api_health(read_responses(spark, data_dir))


API_HEALTH_SQL = f"""
select client, range_start::date as dt, outcome, count(*) as response_cnt,
       count(distinct (range_start, range_end)) as request_cnt,
       coalesce(sum(records), 0)::bigint as record_cnt
from {_CLASSIFIED_RESPONSES_SQL} group by all
"""


def extract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that need a backfill because no usable response covers them."""
    return responses.coverage_gaps(read_responses(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
with spans as (select * exclude (body) from {_CLASSIFIED_RESPONSES_SQL} where range_end >= range_start),
good as (select * from spans where usable),
starts as (
    select client, min(range_start) as gap_start from spans group by client
    union select client, range_end + interval 1 microsecond from good),
gaps as (
    select client, gap_start, coalesce(
        (select min(range_start) - interval 1 microsecond from good
         where good.client = starts.client and range_start > gap_start),
        (select max(range_end) from spans where spans.client = starts.client)) as gap_end
    from starts
    where not exists (select 1 from good where good.client = starts.client
                      and gap_start between range_start and range_end))
select *, (select count(*) from spans where spans.client = gaps.client and not usable
           and range_start <= gap_end and range_end >= gap_start) as failed_cnt
from gaps where gap_start <= gap_end
"""
