"""Tests for column expressions, using Python and NumPy as reference implementations."""

import math
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwarden.clock import Clock, MarketClose
from barwarden.functions import dates, numbers, text
from barwarden.functions.sessions import ExchangeCalendar
from barwarden.schemas import DATE, DOUBLE, HOLIDAYS, STRING, TIMESTAMP, build_schema
from tests.frames import make_df

DAYS = [
    start + timedelta(offset)
    for start in (date(1969, 12, 20), date(2024, 2, 20))
    for offset in range(25)
]


def evaluate(spark, expr_fn, data_type, *input_columns):
    """Evaluate ``expr_fn`` on the input columns, each given as a list of values, and collect the results."""
    names = [f"x{index}" for index in range(len(input_columns))]
    rows = [
        dict(zip(names, values, strict=True))
        for values in zip(*input_columns, strict=True)
    ]
    df = make_df(spark, rows, build_schema(**dict.fromkeys(names, data_type)))
    return [value for (value,) in df.select(expr_fn(*map(F.col, names))).collect()]


def test_previous_business_day(spark):
    expected = np.busday_offset(DAYS, -1, roll="forward").tolist()
    assert evaluate(spark, dates.previous_business_day, DATE, DAYS) == expected


def test_business_day_count_is_inclusive(spark):
    start_dates, end_dates = zip(
        *((start, end) for start in DAYS for end in DAYS if start <= end), strict=True
    )
    expected = np.busday_count(
        start_dates, [end + timedelta(1) for end in end_dates]
    ).tolist()
    assert (
        evaluate(spark, dates.business_day_count, DATE, start_dates, end_dates)
        == expected
    )


@pytest.mark.parametrize(
    "holidays", [[], [*DAYS[3:11], DAYS[4], DAYS[30], DAYS[34], DAYS[35]]]
)
def test_session_number_round_trip_rolls_forward_to_trading_day(spark, holidays):
    calendar = ExchangeCalendar.from_holidays(
        make_df(spark, [{"holiday_date": day} for day in holidays], HOLIDAYS)
    )
    next_sessions = evaluate(
        spark,
        lambda day: calendar.session_with_number(calendar.session_number(day)),
        DATE,
        DAYS,
    )
    assert (
        next_sessions
        == np.busday_offset(DAYS, 0, roll="forward", holidays=holidays).tolist()
    )
    assert (
        evaluate(spark, calendar.is_session, DATE, DAYS)
        == np.is_busday(DAYS, holidays=holidays).tolist()
    )


@pytest.mark.parametrize(
    "close",
    [
        MarketClose(time(16), "America/New_York"),
        MarketClose(time(17, 30), "Asia/Tokyo"),
    ],
)
def test_market_close_honours_daylight_saving(spark, close):
    expected = [
        datetime.combine(day, close.at, ZoneInfo(close.zone)).astimezone(UTC)
        for day in DAYS
    ]
    close_times = evaluate(
        spark, lambda day: dates.market_close_utc(day, close), DATE, DAYS
    )
    assert close_times == [timestamp.replace(tzinfo=None) for timestamp in expected]


def test_timestamp_functions_ignore_dst_gap_in_session_time_zone(spark):
    gap_time = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    assert evaluate(spark, dates.whole_seconds, TIMESTAMP, [gap_time]) == [
        gap_time.replace(microsecond=0)
    ]
    assert evaluate(
        spark, dates.hours_between, TIMESTAMP, [gap_time], [gap_time + timedelta(1)]
    ) == [24]


def test_clock_converts_to_utc():
    clock = Clock.at(datetime(2024, 3, 11, 22, 0, tzinfo=ZoneInfo("America/New_York")))
    assert clock == Clock(datetime(2024, 3, 12, 2, 0), date(2024, 3, 12))


def test_leading_date(spark):
    inputs = [
        "2024-02-29",
        "2024-02-29 23:00-05:00",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(spark, dates.leading_date, STRING, inputs)
        == [date(2024, 2, 29)] * 2 + [None] * 6
    )


def test_parse_decimal(spark):
    valid_cases = {
        " 7.10 ": 7.1,
        "+3": 3.0,
        "2.6e+01": 26.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
    }
    invalid_inputs = [
        "",
        "x",
        "NaN",
        "inf",
        "1e999",
        "$12.50",
        "1.2M",
        "1 200",
        "12d",
        "0x1p3",
        "4\n",
        "\t4",
        None,
    ]
    parsed = evaluate(
        spark, numbers.parse_decimal, STRING, [*valid_cases, *invalid_inputs]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_whole_number_truncates_within_64_bits(spark):
    values = [12.7, -12.7, -(2.0**63), 2.0**63, -1e19, math.inf, math.nan, None]
    assert evaluate(spark, numbers.whole_number, DOUBLE, values) == [
        12,
        -12,
        -(2**63),
        None,
        None,
        None,
        None,
        None,
    ]


def test_simple_return_with_zero_base_has_sign_of_close(spark):
    closes = [150.0, 5.0, -5.0, 5.0, 0.0, math.inf, None]
    bases = [100.0, 0.0, 0.0, -0.0, 0.0, math.inf, 0.0]
    returns = evaluate(spark, numbers.simple_return, DOUBLE, closes, bases)
    assert returns == [0.5, math.inf, -math.inf, math.inf, None, None, None]


def test_column_name_normalization(spark):
    names = evaluate(
        spark, text.normal_name, STRING, ["ADJ. CLOSE", " Stock Splits", "WÄHRUNG"]
    )
    assert names == ["adj_close", "_stock_splits", "währung"]


def test_symbol_normalization_changes_only_width_ascii_case_and_surrounding_spaces(
    spark,
):
    normalized = evaluate(
        spark, text.folded_symbol, STRING, [" br k.b ", "ａＢ－Ｗ", "\té"]
    )
    assert normalized == ["BR K.B", "AB-W", "\té"]
