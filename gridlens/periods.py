"""Date and time ranges used to filter jobs and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of UTC dates. If either bound is missing, all non-null values match."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.bounded and self.start > self.end:
            raise ValueError(
                f"the date window is reversed: {self.start} is after {self.end}"
            )

    @property
    def bounded(self) -> bool:
        return self.start is not None and self.end is not None

    def holds_day(self, day: Column) -> Column:
        return day.between(self.start, self.end) if self.bounded else day.isNotNull()

    def holds(self, ts: Column) -> Column:
        """Check whether `ts` is in the window, without casting it to a date, to allow predicate pushdown."""
        if not self.bounded:
            return ts.isNotNull()
        return (ts >= utc_midnight(self.start)) & (
            ts < utc_midnight(self.end + timedelta(days=1))
        )


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of timezone-aware timestamps."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the bounds of a time range need a time zone")
        if self.start > self.end:
            raise ValueError(
                f"the time range is reversed: {self.start} is after {self.end}"
            )

    @classmethod
    def last_days(cls, end: datetime, days: int = 90) -> TimeRange:
        return cls(end - timedelta(days=days), end)

    def holds(self, ts: Column) -> Column:
        return ts.between(self.start, self.end)


ALL_DAYS = DateWindow()

# Periods for the predefined reports in each package's `queries` module. Jobs take their periods as arguments.
INGEST_WINDOW = DateWindow(date(2024, 1, 1), date(2026, 3, 31))
DASHBOARD_RANGE = TimeRange.last_days(utc_midnight(date(2026, 4, 1)))
TRAINING_END = utc_midnight(date(2026, 3, 18))
