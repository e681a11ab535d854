"""Test physical plan properties that affect performance at scale but not query results."""

import re
from datetime import date

import pytest

from attemptlake.models import difficulty, ratings
from attemptlake.models.recommend import recommend_blocks
from attemptlake.models.sides import ParameterJoiner
from attemptlake.operators import dashboard, ordered, sketches, validation
from attemptlake.operators.blocks import block_dropoff
from attemptlake.operators.calendar import DayRange
from attemptlake.operators.salting import BROADCAST_ROWS_CONF
from attemptlake.operators.sessions import study_sessions
from attemptlake.plans.extract import decode_saved_responses
from attemptlake.queries import blocks, extraction, students
from attemptlake.queries.catalog import all_queries
from attemptlake.sources.tables import read_attempts, read_raw, read_responses
from attemptlake.workspace import checkpoint_df
from tests.support.compare import assert_matches_sql

OCTOBER = DayRange(date(2025, 10, 1), date(2025, 10, 31))
ANALYSES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.endswith(
        ("activity", "blocks", "dashboard", "quality", "students")
    )
}

# The JVM interprets methods that are longer than this many bytes instead of compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_and_cross_joins(spark, small_data, plan_of, name):
    plan = plan_of(ANALYSES[name](spark, small_data))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(dashboard.dau(read_attempts(spark, small_data), OCTOBER))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*LessThanOrEqual", plan
    )
    assert "ReadSchema: struct<user_id:string,created_at:timestamp_ntz>" in plan


def test_date_filter_prunes_partitions(spark, small_data, lake, plan_of):
    lake.attempts.seed(read_attempts(spark, small_data))
    plan = plan_of(dashboard.dau(lake.attempts.read(), OCTOBER))
    assert re.search(r"PartitionFilters: .*>= 2025-10-01.*<= 2025-10-31", plan)
    assert "ReadSchema: struct<user_id:string>" in plan


def test_all_cards_share_single_scan(spark, small_data, plan_of):
    cards = dashboard.build_all_cards(
        read_attempts(spark, small_data), {"a": OCTOBER, "b": DayRange()}
    )
    assert plan_of(cards).count("ReadSchema") == 1


@pytest.mark.parametrize("analyse", [study_sessions, block_dropoff])
def test_analysis_scans_attempts_once(spark, small_data, analyse):
    attempts = read_attempts(spark, small_data)
    instrumented_df, rows_read = with_read_counter(attempts)
    analyse(instrumented_df).collect()
    assert rows_read.value == attempts.count()


def test_decoding_scans_responses_once(spark, small_data, lake):
    responses = read_responses(spark, small_data)
    instrumented_df, rows_read = with_read_counter(responses)
    decode_saved_responses(instrumented_df, lake).collect()
    assert rows_read.value == responses.count()


def test_filter_does_not_reparse_validated_records(spark, small_data, plan_of):
    valid_df = validation.valid_attempts(
        validation.judge_raw(read_raw(spark, small_data))
    )
    plan = plan_of(valid_df.where("attempt_type = 'run' and src_pos > 5"))
    assert len(re.findall(r"parseJson\(concat", plan)) == 1
    assert len(re.findall(r"Arguments: \[(_reread|_read_literals)\(", plan)) == 2
    assert re.search(r"PushedFilters: .*GreaterThan\(src_pos,5\)", plan)


@pytest.mark.parametrize(
    ("judge", "read"),
    [
        (validation.judge_raw, read_raw),
        (validation.judge_repaired, read_raw),
    ],
)
def test_validation_codegen_stays_below_jit_limit(
    spark, small_data, plan_of, judge, read
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = plan_of(judge(read(session, small_data)), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT


@pytest.fixture
def skewed_attempts(spark):
    """Return attempts where a third share one key, in a session with lowered size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) as copy_of",
        "string(copy_of) as user_id",
        "string(copy_of % 997) as lis_result_sourcedid",
        "'submit' as attempt_type",
        "timestamp_ntz '2025-10-01 09:00:00' as created_at",
    )


def test_bloom_filter_probe_uses_skew_join_for_hot_key(skewed_attempts, plan_of):
    bloom_filter = checkpoint_df(sketches.build_bloom_filter(skewed_attempts))
    probed_df = sketches.probe_bloom_filter(skewed_attempts, bloom_filter)
    probed_df.toArrow()
    assert "skew=true" in plan_of(probed_df)


def test_recommendation_ranking_join_is_salted(skewed_attempts, plan_of):
    plan = plan_of(recommend_blocks(skewed_attempts))
    shuffles = re.findall(
        r"Exchange\nInput .*user_id.*\nArguments: (.*context.*)", plan
    )
    assert shuffles
    assert all("_salt" in keys for keys in shuffles)


def test_block_ranking_avoids_single_partition_sort(skewed_attempts, plan_of):
    plan = plan_of(recommend_blocks(skewed_attempts))
    context_shuffle_pattern = (
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(context#\d+, \d+\)"
    )
    shuffle_inputs = re.findall(context_shuffle_pattern, plan)
    assert shuffle_inputs and "SinglePartition" not in plan
    assert not any("block_id" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("fitted", "further_keys"), [(difficulty, []), (ratings, ["dt"])]
)
def test_large_models_salt_every_fact_table_shuffle(
    skewed_attempts, plan_of, fitted, further_keys
):
    skewed_attempts.sparkSession.conf.set(BROADCAST_ROWS_CONF, 0)
    date_expr = "date(created_at) as dt"
    facts = skewed_attempts.selectExpr(
        "user_id",
        "lis_result_sourcedid as block_id",
        date_expr,
        "id as tries",
        "id % 2 as hits",
    )
    parameters = skewed_attempts.selectExpr(
        "if(id % 2 = 0, 'user', 'block') as kind",
        "string(id) as item",
        date_expr,
        "id / 9 as value",
    )
    plan = plan_of(
        fitted.improved(facts, parameters, ParameterJoiner(parameters, further_keys))
    )
    shuffles = re.findall(r"Exchange\nInput .*hits.*\nArguments: (.*)", plan)
    assert shuffles
    assert all("_salt" in keys for keys in shuffles) and "Broadcast" not in plan


@pytest.mark.parametrize("seconds", [7, 10**9])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (blocks.block_transitions, blocks.BLOCK_TRANSITIONS_SQL),
        (blocks.trial_run_effect, blocks.TRIAL_RUN_EFFECT_SQL),
        (extraction.extract_coverage_gaps, extraction.COVERAGE_GAPS_SQL),
        (students.attempts_to_solve, students.ATTEMPTS_TO_SOLVE_SQL),
        (students.submit_bursts, students.SUBMIT_BURSTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_are_invariant_to_time_slice_width(
    spark, awkward_data, query, sql, seconds
):
    session = spark.newSession()
    session.conf.set(ordered.SLICE_SECONDS_CONF, seconds)
    assert_matches_sql(query(session, awkward_data), sql, awkward_data)
