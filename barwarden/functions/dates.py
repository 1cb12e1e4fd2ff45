"""Closed-form expressions for weekday arithmetic and market times, which avoid a calendar table join.

Weekdays are numbered consecutively, so counting and listing them only takes integer arithmetic.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwarden.clock import NEW_YORK_CLOSE, MarketClose

# Offset in days from weekday number 0 (a Monday) to 1970-01-01.
_EPOCH_WEEKDAY = 3


def utc_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a naive datetime in the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def leading_date(text: Column | str) -> Column:
    """Parse the yyyy-mm-dd prefix of ``text``, ignoring the rest. Return null if it is missing or invalid."""
    return F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) < 5


def previous_business_day(day: Column | str) -> Column:
    """Return the last weekday strictly before ``day``. Saturday, Sunday and Monday map to Friday."""
    weekday = F.weekday(day)
    return F.date_sub(day, F.when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))


def weekday_number(day: Column | str) -> Column:
    """Return the sequential number of the first weekday on or after ``day``."""
    weeks = F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))


def date_from_weekday_number(number: Column) -> Column:
    """Convert a sequential weekday number to a date."""
    return F.date_from_unix_date(
        (number + F.floor(number / 5) * 2 - _EPOCH_WEEKDAY).cast("int")
    )


def business_day_count(first: Column | str, last: Column | str) -> Column:
    """Count weekdays from ``first`` to ``last`` inclusive. The result is zero or negative if ``last`` is earlier."""
    return weekday_number(F.date_add(last, 1)) - weekday_number(first)


def numbers_between(start: Column, stop: Column) -> Column:
    """Return an array of the integers in ``[start, stop)``, or null if the range is empty."""
    return F.when(start < stop, F.sequence(start, stop - 1))


def market_close_utc(day: Column, close: MarketClose = NEW_YORK_CLOSE) -> Column:
    """Return the market close on ``day`` as a UTC timestamp, accounting for daylight saving time."""
    local_close = day.cast("timestamp_ntz") + F.expr(
        f"INTERVAL '{close.at:%H:%M:%S}' HOUR TO SECOND"
    )
    return F.convert_timezone(F.lit(close.zone), F.lit("UTC"), local_close)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def whole_seconds(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to seconds. Avoids ``date_trunc``, which converts via the session time zone."""
    fraction = F.extract(F.lit("SECOND"), moment) % 1
    return moment - fraction.cast("interval second")
