"""Date ranges and gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, datediff, explode, expr, lead, lit, zeroifnull
from pyspark.sql.types import NumericType

from attemptlake.functions import attempt, clock


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range ends on {self.last}, before its first day {self.first}"
            )

    @classmethod
    def day_before(cls, run_date: date) -> DayRange:
        """Return the range processed by a run on ``run_date``: the previous day."""
        return cls(run_date - clock.DAY, run_date - clock.DAY)

    @classmethod
    def spanning(cls, ranges: Iterable[DayRange]) -> DayRange:
        """Return the smallest range that covers all of ``ranges``."""
        first_days, last_days = zip(
            *[(days.first, days.last) for days in ranges], strict=True
        )
        return cls(
            None if None in first_days else min(first_days),
            None if None in last_days else max(last_days),
        )

    @property
    def start(self) -> datetime:
        """The range's first microsecond."""
        return datetime.combine(self.first or date.min, time.min)

    @property
    def end(self) -> datetime:
        """The range's last microsecond."""
        return datetime.combine(self.last or date.max, time.max)

    def holds_day(self, day: Column) -> Column:
        """Return a range predicate on a date column that allows partition pruning."""
        return self._between(
            day, *map(clock.calendar_day, (self.start.date(), self.end.date()))
        )

    def holds_time(self, timestamp: Column) -> Column:
        """Return a range predicate on a timestamp column that allows row group skipping."""
        return self._between(
            timestamp,
            clock.timestamp_ntz_literal(self.start),
            clock.timestamp_ntz_literal(self.end),
        )

    def _between(self, value: Column, low: Column, high: Column) -> Column:
        meets_lower_bound = value >= low if self.first else lit(True)
        return meets_lower_bound & (value <= high) if self.last else meets_lower_bound


ALL_DAYS = DayRange()


def with_day(attempts: DataFrame) -> DataFrame:
    """Add the attempt date as ``dt``, unless that partition column is already present."""
    return (
        attempts
        if "dt" in attempts.columns
        else attempts.withColumn("dt", attempt.day())
    )


def filter_by_days(attempts: DataFrame, days: DayRange) -> DataFrame:
    """Filter attempts to the given date range, adding ``dt`` if it is missing."""
    if days == ALL_DAYS:
        return with_day(attempts)
    if "dt" in attempts.columns:
        return attempts.filter(days.holds_day(col("dt")))
    return with_day(attempts.filter(days.holds_time(col("created_at"))))


def distinct_days(attempts: DataFrame) -> list[date]:
    """Return the sorted dates that have attempts. Safe to collect: there is one row per day."""
    return sorted(
        row.dt for row in with_day(attempts).select("dt").distinct().collect()
    )


def fill_missing_days(daily: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-filled row for each missing day between a series' first and last ``dt``.

    ``daily`` must have one row per series and day. Each row is exploded to cover the gap after it,
    so the metrics are computed once and no calendar join is needed. Non-numeric columns are null
    in the added rows.
    """
    next_day = lead("dt").over(Window.partitionBy(*series_keys).orderBy("dt"))
    metric_exprs = [
        f"if(_ahead = 0, {field.name}, {0 if isinstance(field.dataType, NumericType) else 'null'})"
        f" as {field.name}"
        for field in daily.schema
        if field.name not in (*series_keys, "dt")
    ]
    return (
        daily.withColumn("_empty_days", zeroifnull(datediff(next_day, "dt") - 1))
        .withColumn("_ahead", explode(expr("sequence(0, _empty_days)")))
        .selectExpr(*series_keys, "date_add(dt, _ahead) as dt", *metric_exprs)
    )
