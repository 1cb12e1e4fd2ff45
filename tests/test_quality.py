"""Tests for the data quality checks against hand-computed results."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from barwarden.clock import Clock
from barwarden.operators.browsing import query_bars
from barwarden.operators.quality import quality_report
from barwarden.operators.quality_history import compute_verdicts_as_of
from barwarden.operators.quality_views import build_quality_matrix
from barwarden.operators.selection import union_by_name, universe_of
from barwarden.profiles import GUIDE, NOTEBOOK, SHIPPED, Completeness, QualityRules
from barwarden.sources.dataset import Dataset
from tests.comparison import assert_same_table
from tests.frames import CLOCK, make_df, history


def get_quality_report(spark, rows, profile=SHIPPED, clock=CLOCK):
    return quality_report(
        make_df(spark, rows), universe_of(spark, ["A"]), clock, profile.quality
    ).first()


def test_friday_bar_is_fresh_on_monday_across_dst_transition(spark):
    assert get_quality_report(spark, history("A", [10])) == (
        "A",
        True,
        71.5,
        1.0,
        True,
        True,
        True,
        True,
    )
    assert not get_quality_report(spark, history("A", [10], date(2024, 3, 7))).fresh


def test_ticker_without_bars_fails_every_check(spark):
    assert get_quality_report(spark, history("B", [10])) == (
        "A",
        False,
        None,
        0.0,
        False,
        False,
        False,
        False,
    )
    assert get_quality_report(spark, [], GUIDE).issue_description == "No data found"


def test_price_move_equal_to_threshold_fails(spark):
    assert not get_quality_report(spark, history("A", [100, 150])).no_extreme_moves


def test_price_move_direction_depends_on_profile(spark):
    rows = history("A", [100, 160])
    assert not get_quality_report(spark, rows).no_extreme_moves
    assert get_quality_report(spark, rows, NOTEBOOK).no_extreme_moves


def test_price_move_across_window_start_is_ignored(spark):
    assert get_quality_report(spark, history("A", [10] + [100] * 252)).no_extreme_moves
    assert get_quality_report(
        spark, history("A", [10, None] + [100] * 251)
    ).no_extreme_moves
    assert not get_quality_report(
        spark, history("A", [10] + [100] * 251)
    ).no_extreme_moves


def test_null_close_is_invalid_and_masks_price_move_only_in_guide_profile(spark):
    rows = history("A", [10, None, 100])
    assert get_quality_report(spark, rows)[5:7] == (False, False)
    assert (
        get_quality_report(spark, rows, GUIDE).issue_description
        == "Data not fresh, Data incompleteness, Invalid prices"
    )


def test_negative_volume_fails_only_in_profiles_that_check_volume(spark):
    rows = history("A", [10], volume=-1)
    assert not get_quality_report(spark, rows).valid_prices
    assert get_quality_report(spark, rows, NOTEBOOK).valid_prices


def test_weekday_completeness_must_exceed_its_target(spark):
    rows = history("A", [10] * 50)
    del rows[20]
    assert get_quality_report(spark, rows)[3:5] == (1.0, True)
    assert get_quality_report(
        spark, rows, SHIPPED.with_quality(completeness=Completeness.WEEKDAYS)
    )[3:5] == (0.98, False)


def test_weekday_completeness_rounds_half_to_even(spark):
    rows = history("A", [10] * 160)
    del rows[20:23]
    assert get_quality_report(spark, rows, NOTEBOOK).completeness == 0.9812


def test_weekday_only_data_fails_trailing_completeness_target(spark):
    assert get_quality_report(spark, history("A", [10] * 60), GUIDE)[2:4] == (
        23 / 30,
        False,
    )


def test_clock_window_and_threshold_are_configurable(spark):
    rows = history("A", [-1, 10, 12])
    assert get_quality_report(spark, rows, SHIPPED.with_quality(window_rows=2)).passed
    assert not get_quality_report(
        spark, rows, SHIPPED.with_quality(window_rows=2, move_threshold=0.1)
    ).passed
    assert not get_quality_report(
        spark, rows, SHIPPED.with_quality(window_rows=2), CLOCK.days_later(1)
    ).passed


@pytest.mark.parametrize("setting", [{"window_rows": 0}, {"move_threshold": 0}])
def test_quality_rules_reject_non_positive_settings(setting):
    with pytest.raises(ValueError, match="must be positive"):
        QualityRules(**setting)


def test_quality_matrix_includes_only_checks_present_in_report(spark):
    report = quality_report(
        make_df(spark, history("A", [0])), universe_of(spark, ["A"]), CLOCK
    )
    matrix = build_quality_matrix(report.drop("complete", "no_extreme_moves"))
    assert matrix.first().asDict() == {"ticker": "A", "fresh": 1, "valid_prices": 0}


def test_seven_day_market_passes_checks_and_query_range_is_inclusive(spark):
    today = CLOCK.as_of
    rows = [
        {
            "ticker": "A",
            "date": today - timedelta(age),
            "close": 100 + age,
            "volume": 1000,
        }
        for age in range(60)
    ]
    assert get_quality_report(spark, rows).passed
    assert get_quality_report(spark, rows, NOTEBOOK).completeness > 1
    assert get_quality_report(spark, rows, GUIDE).issue_description == "None"
    last_week_bars = query_bars(
        make_df(spark, rows), ["A", "O'Q"], today - timedelta(7), today
    )
    assert [bar.close for bar in last_week_bars.collect()] == list(range(100, 108))


@pytest.mark.parametrize("window_rows", [1, 3, None])
def test_as_of_verdicts_match_per_date_quality_reports(spark, awkward_dir, window_rows):
    dataset = Dataset(spark, awkward_dir)
    rules = replace(SHIPPED.quality, window_rows=window_rows)
    bars = dataset["stored_bars"]
    universe = dataset["universe"]
    clocks = [Clock.at(datetime(2024, 3, day)) for day in (1, 3, 4, 8)]
    expected = union_by_name(
        quality_report(
            bars.where(bars.date < clock.as_of), universe, clock, rules
        ).selectExpr(
            f"DATE '{clock.as_of}' AS as_of",
            "ticker",
            "fresh",
            "valid_prices",
            "no_extreme_moves",
            "passed",
        )
        for clock in clocks
    )
    actual = compute_verdicts_as_of(
        bars, universe, [clock.as_of for clock in clocks], rules
    )
    assert_same_table(actual.drop("weekday_completeness"), expected.toArrow())
