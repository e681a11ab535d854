"""Load deduplicated attempts into Parquet, a database and the gradebook."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from attemptlake.functions import clock
from attemptlake.operators import constraints, dedupe
from attemptlake.operators.calendar import ALL_DAYS, DayRange
from attemptlake.operators.dashboard import CARDS
from attemptlake.operators.ordered import assign_row_numbers
from attemptlake.plans import load, reporting
from attemptlake.queries.common import (
    ATTEMPT_SQL,
    DEDUPED_ATTEMPTS_SQL,
    KEY_SQL,
    create_empty_lake,
    create_lake_with_history,
)
from attemptlake.schema import ATTEMPT_COLUMNS
from attemptlake.sinks.database import Database, DatabaseTable, in_process_database
from attemptlake.sinks.lake import Lake
from attemptlake.sources.tables import read_attempts, read_raw, read_staged
from attemptlake.workspace import checkpoint_df

_VIOLATES_CONSTRAINT_SQL = (
    "length(user_id) > 32 or attempt_type not in ('run', 'submit')"
)


def build_attempts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the attempts table, import history and return it. Run twice to check idempotency."""
    table = create_empty_lake(spark).attempts
    for _ in range(2):
        table.create()
        table.import_history(read_attempts(spark, data_dir))
    return table.read()


ATTEMPTS_WITH_DAY_SQL = "select *, created_at::date as dt from attempts"


def load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged batches, reload the last to simulate a rerun, and return the table."""
    lake = create_lake_with_history(spark, data_dir)
    staged = read_staged(spark, data_dir)
    load_result = load.load_batches(staged, lake)
    load.load_batches(_last_batch(staged, load_result), lake)
    return lake.attempts.read().drop("dt")


ACCEPTED_ATTEMPTS_SQL = f"""
select {ATTEMPT_SQL}, batch_date, src_pos from staged_attempts
where batch_date not in (select batch_date from staged_attempts where {_VIOLATES_CONSTRAINT_SQL})
qualify row_number() over (partition by {KEY_SQL} order by batch_date, src_pos) = 1
"""

LOADED_TABLE_SQL = f"""
select * from attempts
union all
select (select coalesce(max(id), 0) from attempts)
       + row_number() over (order by batch_date, src_pos), {ATTEMPT_SQL}
from ({ACCEPTED_ATTEMPTS_SQL}) anti join attempts using ({KEY_SQL})
"""


def compact_attempts_table(
    spark: SparkSession, data_dir: str, max_rows: int = 1_000_000
) -> DataFrame:
    """Load batches sequentially, compact each daily partition, and return rows with file paths.

    Compaction runs twice to simulate a rerun; the second run rewrites nothing.
    """
    lake = create_lake_with_history(spark, data_dir)
    for _ in load.load_one_by_one(read_staged(spark, data_dir), lake):
        pass
    for _ in range(2):
        lake.attempts.compact(max_rows)
    return lake.attempts.read().withColumn("data_file", input_file_name())


def dashboard_follow_loads(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Load batches sequentially and return the seven dashboard cards published after each load.

    Each refresh reopens the lake to simulate a restart, so it relies only on persisted state.
    """
    lake = create_lake_with_history(spark, data_dir)
    filters = {"shown": days}
    reporting.follow_loads(lake, filters)
    published = lake.cards.read([]).select(
        lit(None).cast("date").alias("batch_date"), "*"
    )
    for batch_date in load.load_one_by_one(read_staged(spark, data_dir), lake):
        reporting.follow_loads(Lake(spark, lake.root), filters)
        published = published.union(
            lake.cards.read().select(clock.calendar_day(batch_date), "*")
        )
    return published.drop("date_filter")


CARDS_AFTER_EACH_LOAD_SQL = f"""
with stored as (
    select {ATTEMPT_SQL}, date '0001-01-01' as since from attempts
    union all
    select {ATTEMPT_SQL}, batch_date
    from ({ACCEPTED_ATTEMPTS_SQL}) anti join attempts using ({KEY_SQL})
), labelled as (
    select batch_date, card, user_id,
           case card when 'attempt_type_distribution' then attempt_type
                     when 'success_rate' then
                          case is_correct when true then 'Успешно' when false then 'Неверно' end
                     else created_at::date::varchar end as label
    from stored join (select distinct batch_date from staged_attempts) on since <= batch_date,
         unnest({CARDS}) as cards(card)
), counted as (
    select batch_date, card, label,
           if(card like 'dau%', count(distinct user_id), count(*)) as cnt,
           if(card = 'dau_vs_attempts', count(*), null) as second_cnt
    from labelled where label is not null group by batch_date, card, label
)
select *, rank() over (
    partition by batch_date, card
    order by case when card = 'dau_vs_attempts' then cnt
                  when card in ('attempt_type_distribution', 'success_rate') then -cnt
                  else label::date - date '1970-01-01' end)::int as sort_rank
from counted
"""


def load_database_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load all batches into a database, reload the last one, and return the table.

    If ``database`` is omitted, use an in-process database, which only a local session can access.
    """
    staged = read_staged(spark, data_dir)
    with nullcontext(database) if database else in_process_database(spark) as target:
        table = DatabaseTable(spark, target)
        load_result = load.deliver_batches(staged, table)
        load.deliver_batches(_last_batch(staged, load_result), table)
        return checkpoint_df(table.read().drop("id"))


DATABASE_TABLE_SQL = f"select {ATTEMPT_SQL} from ({ACCEPTED_ATTEMPTS_SQL})"


def _last_batch(staged: DataFrame, load_result: load.Load) -> DataFrame:
    return staged.filter(clock.is_in_dates("batch_date", load_result.accepted[-1:]))


def ingest_raw_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine and load raw records, and return each record's outcome."""
    lake = create_lake_with_history(spark, data_dir)
    load.ingest_raw(read_raw(spark, data_dir), lake)
    return lake.record_outcomes.read()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged batch is loadable and the position of its first violation."""
    return constraints.check_batches(read_staged(spark, data_dir))


BATCH_VIOLATIONS_SQL = f"""
select batch_date, count(*) as row_cnt,
       count(*) filter (has_null) as null_cnt,
       count(*) filter (length(user_id) > 32) as long_user_cnt,
       count(*) filter (attempt_type not in ('run', 'submit')) as bad_type_cnt,
       min(src_pos) filter (has_null or {_VIOLATES_CONSTRAINT_SQL}) as first_bad_pos,
       first_bad_pos is null as loadable
from (select *, user_id is null or attempt_type is null or created_at is null as has_null
      from staged_attempts)
group by batch_date
"""


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by attempt key, keeping the first to arrive."""
    return dedupe.deduplicate_attempts(
        read_staged(spark, data_dir).select("src_pos", *ATTEMPT_COLUMNS)
    )


DEDUPED_ROWS_SQL = f"select src_pos, {ATTEMPT_SQL} from {DEDUPED_ATTEMPTS_SQL}"


def new_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first staged row for each attempt key that is not already stored."""
    staged = read_staged(spark, data_dir).select("src_pos", *ATTEMPT_COLUMNS)
    return dedupe.new_attempts(
        staged, dedupe.prune_to_matching_days(read_attempts(spark, data_dir), staged)
    )


NEW_ATTEMPTS_SQL = f"{DEDUPED_ROWS_SQL} anti join attempts using ({KEY_SQL})"


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ids for new attempts in arrival order, starting after the highest stored id."""
    (max_id,) = read_attempts(spark, data_dir).agg(F.max("id")).first()
    positions = new_attempts(spark, data_dir).select("src_pos")
    return assign_row_numbers(positions, ["src_pos"], "id", first=(max_id or 0) + 1)[0]


NEW_IDS_SQL = f"""
select src_pos,
       (select coalesce(max(id), 0) from attempts) + row_number() over (order by src_pos) as id
from ({NEW_ATTEMPTS_SQL})
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows dropped as duplicates whose values differ from the retained row."""
    staged = read_staged(spark, data_dir)
    stored = read_attempts(spark, data_dir)
    return dedupe.conflicting_duplicates(staged, stored)


CONFLICTING_DUPLICATES_SQL = f"""
with kept as (
    select {ATTEMPT_SQL}, 'stored' as kept_from from attempts
    union all select {ATTEMPT_SQL}, 'staged' from ({NEW_ATTEMPTS_SQL}))
select src_pos, user_id, attempt_type, created_at, kept_from,
       kept.is_correct as kept_verdict, lost.is_correct as lost_verdict,
       kept.oauth_consumer_key is distinct from lost.oauth_consumer_key
       or kept.lis_result_sourcedid is distinct from lost.lis_result_sourcedid
       or kept.lis_outcome_service_url is distinct from lost.lis_outcome_service_url
       as passback_differs
from staged_attempts lost join kept using ({KEY_SQL})
where passback_differs or kept_verdict is distinct from lost_verdict
"""


def merge_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the gradebook from historical attempts, upsert new batches, and return it."""
    gradebook = create_empty_lake(spark).gradebook
    gradebook.seed(read_attempts(spark, data_dir))
    gradebook.merge(new_attempts(spark, data_dir))
    return gradebook.read()


GRADEBOOK_SQL = f"""
select user_id, lis_result_sourcedid as block_id, is_correct, created_at as graded_at,
       lis_outcome_service_url,
       case when is_old then 'kept' when bool_or(is_old) over pair then 'updated'
            else 'inserted' end as action
from (select {ATTEMPT_SQL}, true as is_old from attempts
      union all select {ATTEMPT_SQL}, false from ({NEW_ATTEMPTS_SQL}))
where attempt_type = 'submit' and is_correct is not null and lis_result_sourcedid <> ''
window pair as (partition by user_id, lis_result_sourcedid)
qualify created_at = max(created_at) over pair
"""
