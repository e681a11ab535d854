"""Boundary tests for the analytics queries, with small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from attemptlake.queries import (
    activity,
    blocks,
    dashboard,
    extraction,
    loading,
    quality,
    report,
    students,
)
from tests.support.compare import assert_rows
from tests.support.datasets import (
    TICK,
    at,
    make_attempt,
    response,
    staged,
    stored,
    write,
)

MONDAY = at("2025-09-01 12:00")


def day(offset):
    return MONDAY.date() + timedelta(offset)


def when(days=0, **kwargs):
    return MONDAY + timedelta(days, **kwargs)


def make_daily_attempts(**days_by_user):
    return [
        make_attempt(user, when(offset, seconds=i))
        for user, offsets in days_by_user.items()
        for i, offset in enumerate(offsets)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, attempts=(), **tables):
        return query(spark, write(tmp_path, attempts=stored(attempts), **tables))

    return run_query


def test_category_shares(run):
    categories = [("run", True), ("submit", None), *[("submit", False)] * 3]
    rows = [
        make_attempt("a", when(i), *category) for i, category in enumerate(categories)
    ]
    assert_rows(
        run(dashboard.category_shares, rows),
        [
            ("attempt_type", "run", 1, 20.0),
            ("attempt_type", "submit", 4, 80.0),
            ("outcome", "Успешно", 1, 25.0),
            ("outcome", "Неверно", 3, 75.0),
        ],
    )


def test_weekday_profile_counts_empty_days(run):
    assert_rows(
        run(activity.weekday_profile, make_daily_attempts(a=[0, 0, 7, 8], b=[7])),
        [
            (1, 2, 1.5, 2.0),
            (2, 2, 0.5, 0.5),
            *[(weekday, 1, 0.0, 0.0) for weekday in range(3, 8)],
        ],
    )


def test_report_totals_include_late_rows_and_duplicates(run):
    rows = [make_attempt("a", when(i), batch_date=day(4)) for i in (0, 4, 4)] + [
        make_attempt("a", when(5))
    ]
    assert_rows(
        run(report.report_totals, staged_attempts=staged(rows)),
        [(day(4), day(0), day(4), 3, 5, 3), (day(5), day(5), day(5), 1, 1, 0)],
    )


def test_activity_trend(run):
    assert_rows(
        run(activity.activity_trend, make_daily_attempts(a=[0, 0, 0, 7, 8], b=[0])),
        [
            (day(0), 2, 4, 2.0, 4.0, None, None),
            *[
                (day(i), 0, 0, 2 / (i + 1), 4 / (i + 1), None, None)
                for i in range(1, 7)
            ],
            (day(7), 1, 1, 1 / 7, 1 / 7, 0.5, 0.25),
            (day(8), 1, 1, 2 / 7, 2 / 7, None, None),
        ],
    )


def test_anomalies_are_strictly_outside_50_to_150_percent_of_baseline(run):
    weekly_counts = [[1] * 4, [3] * 4, [5] * 4, [9] * 4, [1, 2, 6, 7]]
    offsets = [
        7 * w + d
        for w, counts in enumerate(weekly_counts)
        for d, n in enumerate(counts)
        for _ in range(n)
    ]
    assert_rows(
        run(activity.activity_anomalies, make_daily_attempts(a=offsets)),
        [
            (day(28), "attempts", 1, 4.0, "dip"),
            (day(29), "attempts", 2, 4.0, "normal"),
            (day(30), "attempts", 6, 4.0, "normal"),
            (day(31), "attempts", 7, 4.0, "spike"),
            *[(day(i), "dau", 1, 1.0, "normal") for i in range(28, 32)],
        ],
    )


def test_peak_minute_is_grouped_by_date_and_clock_minute(run):
    timestamps = [
        when(),
        when(minutes=1) - TICK,
        when(minutes=1),
        when(7),
        when(hours=1),
    ]
    rows = [make_attempt("a", ts) for ts in timestamps] + [
        make_attempt("b", when(), "run")
    ]
    profile = run(activity.hourly_load_profile, rows).collect()
    assert len(profile) == 168
    assert_rows(
        [row for row in profile if any(row[2:])], [(1, 12, 5, 2, 2), (1, 13, 1, 1, 1)]
    )


def test_rolling_windows_span_7_and_30_days(run):
    result_df = run(
        activity.rolling_active_users, make_daily_attempts(a=[0, 1], b=[0, 32])
    )
    metrics_by_date = {row.dt: row[1:] for row in result_df.collect()}
    assert len(metrics_by_date) == 33
    assert [metrics_by_date[day(i)] for i in (0, 1, 6, 7, 29, 30, 31)] == [
        (2, 2, 2, 1),
        (1, 2, 2, 0.5),
        (0, 2, 2, 0),
        (0, 1, 2, 0),
        (0, 0, 2, 0),
        (0, 0, 1, 0),
        (0, 0, 0, None),
    ]


def test_student_is_continuing_after_7_days_and_returning_after_8(run):
    assert_rows(
        run(activity.dau_composition, make_daily_attempts(a=[0, 7], b=[0, 8], c=[8])),
        [
            (day(0), 2, 2, 0, 0, 0),
            *[(day(i), 0, 0, 0, 0, 0) for i in range(1, 7)],
            (day(7), 1, 0, 1, 0, 1),
            (day(8), 2, 1, 0, 1, 0),
        ],
    )


def test_cohorts_start_on_monday_and_include_inactive_weeks(run):
    assert_rows(
        run(activity.retention_cohorts, make_daily_attempts(a=[0], b=[6, 14], c=[7])),
        [
            (day(0), 0, 2, 2, 100.0),
            (day(0), 1, 2, 0, 0.0),
            (day(0), 2, 2, 1, 50.0),
            (day(7), 0, 1, 1, 100.0),
            (day(7), 1, 1, 0, 0.0),
        ],
    )


def test_rollup_distinguishes_null_and_empty_clients(run):
    rows = [
        make_attempt("a", when(29), "run", True),
        make_attempt("a", when(30), oauth_consumer_key=""),
    ]
    run_counts = (1, 1, 1, 1, 0)
    submit_counts = (1, 1, 0, 0, 1)
    total_counts = (2, 1, 1, 1, 1)
    september = [("day", day(29)), ("month", date(2025, 9, 1))]
    october = [("day", day(30)), ("month", date(2025, 10, 1))]
    cross_month = [("week", day(28)), ("total", None)]
    assert_rows(
        run(report.client_period_rollup, rows),
        [(*period, False, None, *run_counts) for period in september + cross_month]
        + [(*period, False, "", *submit_counts) for period in october + cross_month]
        + [(*period, True, None, *run_counts) for period in september]
        + [(*period, True, None, *submit_counts) for period in october]
        + [(*period, True, None, *total_counts) for period in cross_month],
    )


def test_blocks_are_balanced_at_40_to_50_percent_success_rate(run):
    rows = [
        make_attempt("a", when(i, hours=pct), "submit", i < pct, str(pct))
        for pct in (39, 40, 50, 51)
        for i in range(100)
    ]
    rows += [
        make_attempt("b", when(), block="ungraded"),
        make_attempt("c", when(), verdict=True, block=""),
    ]
    bands = {39: "hard", 40: "balanced", 50: "balanced", 51: "easy"}
    assert_rows(
        run(blocks.block_difficulty, rows),
        [(str(pct), 100, 1, 100, pct, float(pct), band) for pct, band in bands.items()]
        + [("ungraded", 1, 1, 0, 0, None, None)],
    )


def test_submit_is_tested_only_if_immediately_preceded_by_run(run):
    events = [
        (0, "submit", True),
        (0, "run"),
        (1, "run"),
        (2, "submit"),
        (3, "submit", False),
    ]
    rows = [make_attempt("a", when(offset), *args) for offset, *args in events]
    rows += [
        make_attempt("a", when(4), "run"),
        make_attempt("a", when(5), verdict=True, block="b2"),
    ]
    rows += [make_attempt("a", when(90), verdict=False)]
    expected = [("b1", 2, 1, 50.0, 0.0), ("b2", 0, 1, None, 100.0)]
    assert_rows(run(blocks.trial_run_effect, rows), expected)


def test_weekly_top_10_failed_blocks_break_ties_by_name(run):
    rows = [
        make_attempt("a", when(seconds=ord(b)), verdict=False, block=b)
        for b in "ABCDEFGHIJK"
    ]
    rows += [make_attempt(user, when(6), verdict=False, block="K") for user in "bc"]
    rows += [
        make_attempt(user, when(offset), verdict=True, block="K")
        for user, offset in (("b", 7), ("c", 0))
    ]
    assert_rows(
        run(blocks.top_failed_blocks, rows),
        [
            (day(0), 1, "K", 2, 3),
            *[(day(0), rank, b, 1, 1) for rank, b in enumerate("ABCDEFGHI", 2)],
        ],
    )


def test_student_drops_off_after_14_inactive_days(run):
    rows = [
        make_attempt("solved", when(), verdict=True),
        make_attempt("stuck", when(), "run", True, block="b2"),
        make_attempt("stuck", when(), verdict=False),
        make_attempt("recent", when(1)),
        make_attempt("last", when(14), block="b2"),
        make_attempt("stuck", when(40), block=None),
    ]
    assert_rows(run(blocks.block_dropoff, rows), [("b1", 3, 2, 1), ("b2", 2, 0, 0)])


def test_block_transitions(run):
    rows = [
        make_attempt("a", when(i), block=b)
        for i, b in enumerate(["x", "x", "", "y", "x", "y"])
    ]
    rows += [
        make_attempt("b", when(), block="w"),
        make_attempt("b", when(), "run", block="x"),
    ]
    assert_rows(
        run(blocks.block_transitions, rows),
        [("x", "y", 2, 1, 2 / 3), ("x", "w", 1, 1, 1 / 3), ("y", "x", 1, 1, 1.0)],
    )


def test_student_progress(run):
    rows = [
        make_attempt("a", when(), "run", True),
        make_attempt("a", when(2), verdict=True, block=None),
        make_attempt("a", when(3), verdict=True, block="b2"),
        make_attempt("a", when(3, hours=1), verdict=True, block="b2"),
        make_attempt("A", when(), block=""),
    ]
    assert_rows(
        run(students.student_progress, rows),
        [
            ("a", 1, 3, 3, 2, 1, 3, 2, when(), when(3, hours=1)),
            ("A", 0, 1, 0, 0, 0, 1, 1, when(), when()),
        ],
    )


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(run):
    first = when(hours=11.75)
    second = when(hours=12.25)
    third = when(hours=12.75) + TICK
    rows = [
        make_attempt("a", first, "run", True),
        make_attempt("a", second, verdict=True, block="b2"),
    ]
    assert_rows(
        run(students.study_sessions, [*rows, make_attempt("a", third, block="")]),
        [("a", first, second, 2, 1, 1, 2), ("a", third, third, 1, 1, 0, 0)],
    )


def test_attempts_are_counted_up_to_first_correct_submit(run):
    solved_at = when(seconds=1.5)
    rows = [
        make_attempt("a", when(), "run", True),
        make_attempt("a", when()),
        make_attempt("a", solved_at, "run"),
    ]
    rows += [
        make_attempt("a", ts, verdict=True) for ts in (solved_at, solved_at + TICK)
    ]
    assert_rows(
        run(
            students.attempts_to_solve,
            [*rows, make_attempt("b", when(), verdict=False)],
        ),
        [
            ("a", "b1", when(), solved_at, 2, 2, 1.5),
            ("b", "b1", when(), None, 0, 1, None),
        ],
    )


def test_burst_requires_10_submits_in_under_60_seconds(run):
    rows = [make_attempt(user, when(seconds=i)) for user in "ab" for i in range(9)]
    rows += [
        make_attempt("a", when(seconds=60) - TICK),
        make_attempt("a", when(seconds=60)),
    ]
    rows += [
        make_attempt("b", when(seconds=30), "run"),
        make_attempt("b", when(seconds=60)),
    ]
    assert_rows(
        run(students.submit_bursts, rows), [("a", 11, 2, 10, when(seconds=60) - TICK)]
    )


def test_co_solving_groups_are_transitive_at_60_second_boundary(run):
    minute = timedelta(minutes=1)
    delays = {"c": 0 * minute, "a": minute, "b": 2 * minute, "late": 3 * minute + TICK}
    rows = [
        make_attempt(user, when(i) + delay, verdict=True, block=f"b{i}")
        for user, delay in [*delays.items(), ("thrice", minute)]
        for i in range(3 if user == "thrice" else 4)
    ]
    expected = [("a", "a", 3, 2), ("b", "a", 3, 1), ("c", "a", 3, 1)]
    assert_rows(run(students.co_solving_groups, rows), expected)


def test_only_duplicates_with_different_values_are_conflicts(run):
    ann = make_attempt("ann", when(), verdict=True)
    bob = make_attempt("bob", when())
    incoming_rows = [
        ann,
        ann | {"is_correct": None},
        bob,
        bob,
        bob | {"oauth_consumer_key": ""},
    ]
    assert_rows(
        run(
            loading.conflicting_duplicates, [ann], staged_attempts=staged(incoming_rows)
        ),
        [
            (1, "ann", "submit", when(), "stored", True, None, False),
            (4, "bob", "submit", when(), "staged", None, None, True),
        ],
    )


def test_report_and_dashboard_differ_by_duplicates_and_metric_definition(run):
    rows = [
        make_attempt("a", when(), verdict=is_correct) for is_correct in (False, True)
    ]
    rows += [make_attempt("a", when(), "run", True), make_attempt("a", when(1), "run")]
    assert_rows(
        run(quality.report_dashboard_gap, staged_attempts=staged(rows)),
        [(day(0), 3, 2, 1, 100.0, 50.0), (day(1), 1, 1, 0, 0.0, None)],
    )


def test_attempt_is_late_if_received_at_or_after_7am_next_day(run):
    cutoff = when(hours=19)
    arrivals = [("a", cutoff - TICK), ("a", when(9)), ("b", cutoff), ("c", cutoff)]
    rows = [
        make_attempt(user, when(), received_at=arrival) for user, arrival in arrivals
    ]
    rows += [
        make_attempt("c", when(), "run"),
        make_attempt("a", when(1), received_at=when(1, seconds=-0.5)),
    ]
    assert_rows(
        run(quality.late_arrival_profile, staged_attempts=staged(rows)),
        [(day(0), 4, 2, 1, 0, 68_400.0), (day(1), 1, 0, 0, 1, -0.5)],
    )


def test_missing_day_gaps_overall_and_per_client(run):
    rows = [
        row | {"oauth_consumer_key": ""} for row in make_daily_attempts(a=[0, 0, 4])
    ] + make_daily_attempts(b=[1, 2, 4])
    assert_rows(
        run(quality.missing_day_gaps, rows),
        [
            ("all", None, day(3), day(3), 1, 1, 2),
            ("client", "", day(1), day(3), 3, 2, 1),
        ],
    )


def test_audit_counts_row_under_every_matching_rule(run):
    rows = [
        make_attempt("  ", when(), "run", False, block=""),
        make_attempt("\t", when(), block=None, oauth_consumer_key=""),
        make_attempt(
            "a",
            when(),
            verdict=True,
            oauth_consumer_key=" ",
            lis_outcome_service_url="",
        ),
        make_attempt(
            "b",
            when(),
            verdict=True,
            oauth_consumer_key="c",
            lis_outcome_service_url="u",
        ),
    ]
    assert_rows(
        run(quality.audit_stored_attempts, rows), [(day(0), 4, 1, 1, 1, 2, 2, 1)]
    )


def test_api_health(run):
    response_args = [([1, 2], 399), ([3], 200), ([4], 400), ([5], None)]
    response_args += [("[6", 200), ("null", 200), ([], 200)]
    rows = [response(i, day(0), *args) for i, args in enumerate(response_args)]
    non_ok_outcomes = ["http_error", "timeout", "malformed", "not_array", "empty"]
    assert_rows(
        run(
            extraction.api_health,
            api_responses=[*rows, response(9, day(0), [7], hours=(0, 1))],
        ),
        [
            ("site", day(0), "ok", 3, 2, 4),
            *[("site", day(0), outcome, 1, 1, 0) for outcome in non_ok_outcomes],
        ],
    )
