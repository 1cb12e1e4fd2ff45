"""An injectable clock: each run reads the system time once, and operators never read it directly."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self


@dataclass(frozen=True)
class Clock:
    """A run's timestamp (naive UTC) and as-of date."""

    now: datetime
    as_of: date

    @classmethod
    def at(cls, now: datetime) -> Self:
        """Create a clock fixed at ``now``. Naive datetimes are treated as UTC."""
        if now.tzinfo is not None:
            now = now.astimezone(UTC).replace(tzinfo=None)
        return cls(now, now.date())

    @classmethod
    def current(cls) -> Self:
        """Create a clock fixed at the current time."""
        return cls.at(datetime.now(UTC))

    def days_later(self, days: int) -> Self:
        """Return a clock advanced by ``days`` days."""
        return type(self)(self.now + timedelta(days), self.as_of + timedelta(days))


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def lookback(cls, as_of: date, days: int) -> Self:
        """Return the range covering the ``days`` calendar days before ``as_of``."""
        return cls(as_of - timedelta(days), as_of)


@dataclass(frozen=True)
class MarketClose:
    """The local time at which a daily bar is final."""

    at: time
    zone: str


NEW_YORK_CLOSE = MarketClose(time(16), "America/New_York")
