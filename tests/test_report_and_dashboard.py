"""Test the report and dashboard on a batch small enough to verify by hand."""

import csv
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from attemptlake import schema
from attemptlake.functions.ratios import success_rate
from attemptlake.operators import dashboard, report, trends
from attemptlake.operators.calendar import ALL_DAYS, DayRange
from attemptlake.operators.dedupe import deduplicate_attempts
from tests.support.compare import assert_rows
from tests.support.datasets import make_attempt, make_df, staged

BATCH = [
    make_attempt("u1", "2025-12-01 00:00:00", "submit", True),
    make_attempt("u1", "2025-12-01 00:00:00", "submit", False),
    make_attempt("u1", "2025-12-01 00:00:00", "run", None),
    make_attempt("u2", "2025-12-01 23:59:59.999999", "submit", False),
    make_attempt("u2", "2025-12-03 10:00:00", "run", None),
    make_attempt("u3", "2025-12-04 09:00:00", "run", True),
    make_attempt("u3", "2025-12-04 09:00:00.000001", "submit", True),
    make_attempt("u4", "2025-12-05 12:00:00", "submit", None),
]
SHEET_ROWS = [
    {"row_no": 2, "created_at": "2025-12-01", "total_attempts": 70},
    {"row_no": 3, "created_at": "2025-12-03", "total_attempts": 80},
    {"row_no": 5, "created_at": ' a "note",\nin two lines '},
    {"row_no": 4, "created_at": "2025-12-01", "total_attempts": None},
    {"row_no": 6},
]


@pytest.fixture
def batch(spark):
    return make_df(spark, staged(BATCH), schema.STAGED_ATTEMPT_SCHEMA)


@pytest.fixture
def sheet(spark):
    return make_df(spark, SHEET_ROWS, schema.SHEET_ROW_SCHEMA)


def test_report_counts_duplicates_and_includes_empty_days(batch):
    assert_rows(
        report.daily_stats(batch),
        [
            ("2025-12-01", 4, 2, 1, 33.33, 1, 3),
            ("2025-12-02", 0, 0, 0, 0.0, 0, 0),
            ("2025-12-03", 1, 1, 0, 0.0, 1, 0),
            ("2025-12-04", 2, 1, 2, 200.0, 1, 1),
            ("2025-12-05", 1, 1, 0, 0.0, 0, 1),
        ],
    )


def test_success_rate_rounding_matches_numpy(spark):
    ratios = spark.range(4001).select(
        "id", explode(lit([32, 800, 4000, 20000])).alias("whole")
    )
    table = ratios.withColumn("rate", success_rate(col("id"), col("whole"))).toArrow()
    numerator, denominator, rate = (column.to_numpy() for column in table.columns)
    assert np.array_equal(rate, np.round(numerator * 100 / denominator, 2))


def test_dashboard_counts_deduplicated_attempts_and_skips_empty_days(batch):
    deduped_df = deduplicate_attempts(batch)
    daily_rows = [
        (row.dt.day, *row[1:])
        for row in dashboard.dau_vs_attempts(deduped_df).collect()
    ]
    assert daily_rows == [(3, 1, 1, 1), (4, 1, 2, 1), (5, 1, 1, 1), (1, 2, 3, 4)]
    assert dashboard.attempt_type_distribution(deduped_df).collect() == [
        ("submit", 4, 1),
        ("run", 3, 2),
    ]
    assert dashboard.outcome_distribution(deduped_df).collect() == [
        ("Успешно", 3, 1),
        ("Неверно", 1, 2),
    ]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (DayRange(first=date(2025, 12, 4)), {4: 2, 5: 1}),
        (DayRange(last=date(2025, 12, 3)), {1: 4, 3: 1}),
        (DayRange.day_before(date(2025, 12, 2)), {1: 4}),
        (DayRange.day_before(date(2025, 12, 3)), {}),
    ],
)
def test_date_filter_bounds_are_optional_and_inclusive(batch, days, expected):
    card = dashboard.attempts_count(batch, days).collect()
    assert {row.dt.day: row.attempt_cnt for row in card} == expected
    cards = dashboard.build_all_cards(batch, {"chosen": days, "all": ALL_DAYS})
    card = cards.filter("date_filter = 'chosen' and card = 'attempts_count'").collect()
    assert {int(row.label[-2:]): row.cnt for row in card} == expected


def test_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="before its first day"):
        DayRange(date(2025, 12, 2), date(2025, 12, 1))


def test_correlation_is_null_for_constant_series(batch):
    constant_dau_df = batch.filter("created_at >= timestamp_ntz '2025-12-03'")
    assert_rows(
        trends.dau_attempts_correlation(constant_dau_df), [(3, None, None, None)]
    )
    constant_attempts_df = batch.filter("src_pos in (2, 3, 5, 6)")
    assert_rows(
        trends.dau_attempts_correlation(constant_attempts_df), [(2, None, 0.0, 2.0)]
    )
