"""Numeric coercion and price arithmetic that never raise, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in ASCII digits, with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_LONG_LIMIT = 2.0**63


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinite values, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite decimal number.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and hexadecimal numbers.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def whole_number(value: Column) -> Column:
    """Cast ``value`` to long, truncating toward zero. Return null for NaN or on overflow."""
    return F.when(value < _LONG_LIMIT, value.try_cast("long"))


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0 and null for 0/0.

    This keeps price moves from a zero base detectable.
    """
    return nan_to_null(
        F.when(denominator == 0, numerator * math.inf).otherwise(
            numerator / denominator
        )
    )


def simple_return(close: Column, base: Column) -> Column:
    """Compute ``close / base - 1``, handling division by zero as in ``ieee_divide``."""
    return ieee_divide(close, base) - 1
