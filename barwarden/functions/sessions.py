"""Exchange trading calendar, in which a session is any weekday that is not a holiday."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.functions.dates import (
    is_weekday,
    weekday_number,
    date_from_weekday_number,
)


@dataclass(frozen=True)
class ExchangeCalendar:
    """A calendar that numbers trading sessions consecutively, as ``functions.dates`` does for weekdays.

    ``closures`` holds the holidays' weekday numbers in ascending order. They are inlined as literals in the query
    plan, so session arithmetic needs no join.
    """

    closures: tuple[int, ...] = ()

    @classmethod
    def from_holidays(cls, holidays: DataFrame) -> Self:
        """Build a calendar from a ``holiday_date`` column. Collects only distinct weekdays, at most 262 per year."""
        closures = (
            holidays.where(is_weekday("holiday_date"))
            .select(weekday_number("holiday_date"))
            .distinct()
        )
        return cls(tuple(sorted(number for (number,) in closures.collect())))

    def is_holiday(self, day: Column | str) -> Column:
        """Return true if ``day`` is a weekday and the exchange is closed."""
        return is_weekday(day) & weekday_number(day).isin(*self.closures)

    def is_session(self, day: Column | str) -> Column:
        """Return true if ``day`` is a weekday and the exchange is open."""
        return is_weekday(day) & ~weekday_number(day).isin(*self.closures)

    def session_number(self, day: Column | str) -> Column:
        """Return the sequential number of the first session on or after ``day``."""
        number = weekday_number(day)
        return number - _count_below(self.closures, number)

    def session_with_number(self, number: Column) -> Column:
        """Convert a sequential session number to a date."""
        next_sessions = tuple(
            closure - n_prior_closures
            for n_prior_closures, closure in enumerate(self.closures)
        )
        return date_from_weekday_number(
            number + _count_below(next_sessions, number + 1)
        )


def _count_below(numbers: tuple[int, ...], limit: Column) -> Column:
    array_literal = F.expr(
        f"CAST(array({', '.join(map(str, numbers))}) AS ARRAY<BIGINT>)"
    )
    return F.size(F.filter(array_literal, lambda number: number < limit))
