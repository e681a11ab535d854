"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty data."""

import pytest

from attemptlake.queries import (
    activity,
    blocks,
    dashboard,
    extraction,
    loading,
    quality,
    report,
    streams,
    students,
)
from tests.support.compare import assert_matches_sql, connect

SQL_BY_QUERY = {
    activity.activity_anomalies: activity.ACTIVITY_ANOMALIES_SQL,
    activity.activity_calendar: activity.ACTIVITY_CALENDAR_SQL,
    activity.activity_trend: activity.ACTIVITY_TREND_SQL,
    activity.dau_attempts_correlation: activity.DAU_ATTEMPTS_CORRELATION_SQL,
    activity.dau_composition: activity.DAU_COMPOSITION_SQL,
    activity.hourly_load_profile: activity.HOURLY_LOAD_PROFILE_SQL,
    activity.retention_cohorts: activity.RETENTION_COHORTS_SQL,
    activity.rolling_active_users: activity.ROLLING_ACTIVE_USERS_SQL,
    activity.weekday_profile: activity.WEEKDAY_PROFILE_SQL,
    blocks.block_difficulty: blocks.BLOCK_DIFFICULTY_SQL,
    blocks.block_dropoff: blocks.BLOCK_DROPOFF_SQL,
    blocks.block_transitions: blocks.BLOCK_TRANSITIONS_SQL,
    blocks.top_failed_blocks: blocks.TOP_FAILED_BLOCKS_SQL,
    blocks.trial_run_effect: blocks.TRIAL_RUN_EFFECT_SQL,
    dashboard.attempt_labels: dashboard.ATTEMPT_LABELS_SQL,
    dashboard.attempt_type_distribution: dashboard.ATTEMPT_TYPE_DISTRIBUTION_SQL,
    dashboard.attempts_count: dashboard.ATTEMPTS_COUNT_SQL,
    dashboard.attempts_in_range: dashboard.ATTEMPTS_IN_RANGE_SQL,
    dashboard.category_shares: dashboard.CATEGORY_SHARES_SQL,
    dashboard.dashboard_refresh: dashboard.DASHBOARD_CARDS_SQL,
    dashboard.dau: dashboard.DAU_SQL,
    dashboard.dau_vs_attempts: dashboard.DAU_VS_ATTEMPTS_SQL,
    dashboard.graded_attempts: dashboard.GRADED_ATTEMPTS_SQL,
    dashboard.outcome_distribution: dashboard.OUTCOME_DISTRIBUTION_SQL,
    dashboard.previous_day: dashboard.PREVIOUS_DAY_SQL,
    dashboard.scan_attempts: loading.ATTEMPTS_WITH_DAY_SQL,
    extraction.api_health: extraction.API_HEALTH_SQL,
    extraction.extract_coverage_gaps: extraction.COVERAGE_GAPS_SQL,
    extraction.extract_time_range: extraction.REQUEST_OUTCOMES_SQL,
    loading.assign_ids: loading.NEW_IDS_SQL,
    loading.build_attempts_table: loading.ATTEMPTS_WITH_DAY_SQL,
    loading.check_constraints: loading.BATCH_VIOLATIONS_SQL,
    loading.conflicting_duplicates: loading.CONFLICTING_DUPLICATES_SQL,
    loading.dashboard_follow_loads: loading.CARDS_AFTER_EACH_LOAD_SQL,
    loading.first_arrivals: loading.DEDUPED_ROWS_SQL,
    loading.load_attempts: loading.LOADED_TABLE_SQL,
    loading.load_database_table: loading.DATABASE_TABLE_SQL,
    loading.merge_gradebook: loading.GRADEBOOK_SQL,
    loading.new_attempts: loading.NEW_ATTEMPTS_SQL,
    quality.audit_stored_attempts: quality.STORED_ATTEMPTS_AUDIT_SQL,
    quality.late_arrival_profile: quality.LATE_ARRIVAL_PROFILE_SQL,
    quality.missing_day_gaps: quality.MISSING_DAY_GAPS_SQL,
    quality.report_dashboard_gap: quality.REPORT_DASHBOARD_GAP_SQL,
    report.append_daily_report: report.APPENDED_SHEET_SQL,
    report.client_period_rollup: report.CLIENT_PERIOD_ROLLUP_SQL,
    report.daily_counts: report.DAILY_COUNTS_SQL,
    report.daily_stats: report.DAILY_STATS_SQL,
    report.daily_success_rate: report.DAILY_SUCCESS_RATE_SQL,
    report.daily_totals: report.DAILY_TOTALS_SQL,
    report.daily_type_counts: report.DAILY_TYPE_COUNTS_SQL,
    report.displayed_report: report.DISPLAYED_REPORT_SQL,
    report.report_totals: report.REPORT_TOTALS_SQL,
    report.upsert_daily_report: report.UPSERTED_REPORT_SQL,
    streams.stream_active_users: streams.SLIDING_HOURS_SQL,
    streams.stream_daily_windows: streams.CLOSED_DAYS_SQL,
    streams.stream_refresh_metrics: streams.REFRESHED_METRICS_SQL,
    streams.stream_struggle_alerts: streams.STRUGGLE_ALERTS_SQL,
    streams.stream_study_sessions: streams.DELIVERED_SESSIONS_SQL,
    streams.stream_untested_submits: streams.UNTESTED_SUBMITS_SQL,
    students.attempts_to_solve: students.ATTEMPTS_TO_SOLVE_SQL,
    students.co_solving_groups: students.CO_SOLVING_GROUPS_SQL,
    students.co_solving_pairs: students.CO_SOLVING_PAIRS_SQL,
    students.student_progress: students.STUDENT_PROGRESS_SQL,
    students.study_sessions: students.STUDY_SESSIONS_SQL,
    students.submit_bursts: students.SUBMIT_BURSTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql(spark, any_data, query):
    assert_matches_sql(query(spark, any_data), SQL_BY_QUERY[query], any_data)


@parametrize_queries
def test_reference_sql_returns_rows_on_edge_case_data(awkward_data, query):
    assert connect(awkward_data).sql(SQL_BY_QUERY[query]).fetchall()
