"""Tests for reports and views on small inputs against hand-computed results."""

import math
from datetime import date, datetime

from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators import adjustments, browsing, coverage, gaps, updates
from barwarden.operators.quality_history import (
    find_verdict_changes,
    compute_verdicts_as_of,
)
from barwarden.operators.quality_views import sweep_move_thresholds
from barwarden.operators.selection import universe_of
from barwarden.plans.consolidation import select_consensus_bars
from barwarden.schemas import BAR_UPDATES, BROWSE_REQUESTS, HOLIDAYS, PROVIDER_REPLIES
from tests.frames import CLOCK, FRIDAY, column, make_df, history, make_raw_df, weekdays

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, _ = weekdays(5)


def collect_sorted(df, *columns):
    return sorted(df.select(*columns or "*").collect())


def make_bars_df(spark, **days_by_ticker):
    return make_df(
        spark,
        [
            {"ticker": ticker, "date": day}
            for ticker, days in days_by_ticker.items()
            for day in days
        ],
    )


def make_calendar(spark, *holidays):
    return ExchangeCalendar.from_holidays(
        make_df(spark, [{"holiday_date": day} for day in holidays], HOLIDAYS)
    )


def make_updates_df(spark, *rows):
    update_rows = (
        {"update_id": n, "bar_time": datetime(2024, 3, 8, 9), **row}
        for n, row in enumerate(rows, 1)
    )
    return make_df(spark, update_rows, BAR_UPDATES)


def test_adjusted_close_exactly_matches_provider_value(spark):
    bars = history("A", [49, 0, None], open=98, adj_close=1) + history(
        "B", [10], open=8
    )
    adjusted = adjustments.adjust_prices(make_raw_df(spark, bars))
    assert 49 * (1 / 49) != 1
    assert column(adjusted, "close") == [1, 0, None, 10]
    assert column(adjusted, "factor") == [1 / 49, 1, 1, 1]
    assert column(adjusted, "open") == [98 * (1 / 49), 98, 98, 8]


def test_resampling_skips_nulls_and_splits_a_week_between_months(spark):
    thursday, friday, monday = history("A", [2, math.nan, 4], MONDAY, dividend=0.5)
    bars = [
        {**thursday, "high": 9, "low": 2},
        {**friday, "open": 3, "high": 5, "low": 1},
        {**monday, "volume": None},
    ]
    assert collect_sorted(
        adjustments.resample(make_df(spark, bars)).drop("ticker")
    ) == [
        ("1mo", date(2024, 2, 1), None, 9, 2, 2, 1000, 0.5, 1),
        ("1mo", date(2024, 3, 1), 3, 5, 1, 4, 1000, 1, 2),
        ("1wk", date(2024, 2, 26), 3, 9, 1, 2, 2000, 1, 2),
        ("1wk", MONDAY, None, None, None, 4, 0, 0.5, 1),
    ]


def test_browse_results_are_numbered_by_ticker_then_date_descending(spark):
    bars = make_df(
        spark, history("a", [1, 2, 3, 4]) + history("B", [5, 6]) + history("C", [7])
    )
    requests = [
        {
            "request_id": 1,
            "tickers": ["a", "B", "B", None, "b"],
            "start_date": WEDNESDAY,
            "end_date": THURSDAY,
        },
        {"request_id": 2, "tickers": ["C"], "start_date": FRIDAY, "end_date": MONDAY},
        {"request_id": 3, "tickers": ["B"], "start_date": FRIDAY, "end_date": FRIDAY},
    ]
    results = browsing.query_bars_batch(bars, make_df(spark, requests, BROWSE_REQUESTS))
    assert collect_sorted(results, "request_id", "row_no", "close") == [
        (1, 1, 5),
        (1, 2, 3),
        (1, 3, 2),
        (3, 1, 6),
    ]


def test_change_set_compares_latest_update_numerically(spark):
    batch = make_updates_df(
        spark,
        {"ticker": "A", "close": "99"},
        {"ticker": "A", "close": " 7.10 ", "volume": "1000.7"},
        {"ticker": "B", "open": "+3", "close": "x"},
        {"ticker": "C", "close": "2.6e+01"},
    )
    changes = updates.compute_change_set(
        batch, make_df(spark, history("A", [7.1]) + history("B", [math.nan]))
    )
    assert collect_sorted(changes.drop("date")) == [
        ("A", 2, "unchanged", None, 7.1, 7.1),
        ("B", 3, "update", "open,volume", None, None),
        ("C", 4, "insert", None, None, 26),
    ]


def test_coercion_report_preserves_raw_strings(spark):
    batch = make_updates_df(
        spark,
        {"ticker": "A", "close": "$1", "open": "1e3"},
        {"close": "$1", "volume": ""},
        {"close": "NaN"},
    )
    expected = [
        ("close", "$1", 2, 1, 1),
        ("close", "NaN", 1, 0, 3),
        ("volume", "", 1, 0, 2),
    ]
    assert collect_sorted(updates.build_coercion_report(batch)) == expected


def test_reconcile_uses_latest_delivery_and_exact_median(spark):
    raw = make_raw_df(
        spark, history("A", [1, 10, None, 10]) + history("A", [30], delivery_id=2)
    )
    stored = make_df(spark, history("A", [10, math.nan, 10]) + history("B", [1]))
    assert collect_sorted(coverage.reconcile(raw, stored)) == [
        ("A", 1, 0, 2, 1, 2),
        ("B", 0, 1, 0, 0, None),
    ]


def test_staleness_across_dst_transition(spark):
    bars = make_bars_df(spark, A=[FRIDAY], B=[WEDNESDAY], C=[CLOCK.as_of])
    assert collect_sorted(
        coverage.staleness(bars, universe_of(spark, "ABCD"), CLOCK).drop("latest_date")
    ) == [
        ("A", 0, 71.5, "aging"),
        ("B", 2, 119.5, "stale"),
        ("C", 0, 0.5, "current"),
        ("D", None, None, "no_data"),
    ]


def test_symbol_variants_differ_only_in_character_width_case_or_whitespace(spark):
    raw = make_raw_df(
        spark,
        [
            bar
            for ticker in ("AB", " ab", "ＡＢ", "A B")
            for bar in history(ticker, [1, 1])
        ],
    )
    variants = coverage.find_symbol_variants(raw, universe_of(spark, ["Ab", "AB"]))
    assert collect_sorted(variants) == [
        (" ab", "AB", 2, THURSDAY, FRIDAY),
        ("ＡＢ", "AB", 2, THURSDAY, FRIDAY),
    ]


def test_market_wide_gaps_distinguish_holidays_from_outages(spark):
    bars = make_bars_df(
        spark, A=[MONDAY, THURSDAY, FRIDAY], B=[MONDAY, FRIDAY], C=[FRIDAY]
    )
    assert collect_sorted(
        gaps.find_market_wide_gaps(
            bars, make_calendar(spark, TUESDAY, TUESDAY), CLOCK.as_of
        )
    ) == [
        (MONDAY, 2, 2, 0, "normal"),
        (TUESDAY, 2, 0, 1, "holiday"),
        (WEDNESDAY, 2, 0, 1, "outage"),
        (THURSDAY, 2, 1, 0.5, "normal"),
        (FRIDAY, 3, 3, 0, "normal"),
    ]


def test_session_completeness_excludes_weekends_and_holidays(spark):
    new_year = date(2024, 1, 1)
    bars = make_bars_df(
        spark, A=[date(2023, 12, 29), date(2023, 12, 30), new_year, date(2024, 1, 3)]
    )
    report = gaps.session_completeness(
        bars, universe_of(spark, "AB"), make_calendar(spark, new_year)
    )
    assert collect_sorted(report) == [
        ("A", 2023, 1, 1, 1, True),
        ("A", 2024, 2, 1, 0.5, False),
    ]


def test_forward_fill_uses_weekend_close_but_omits_weekend_rows(spark):
    friday = date(2024, 3, 1)
    saturday = date(2024, 3, 2)
    closes = {friday: None, saturday: 5, TUESDAY: 6}
    bars = make_df(
        spark,
        [{"ticker": "A", "date": day, "close": close} for day, close in closes.items()],
    )
    expected = [
        (friday, None, None, True),
        (MONDAY, 5, saturday, False),
        (TUESDAY, 6, TUESDAY, True),
    ]
    assert (
        collect_sorted(gaps.forward_fill_weekday_closes(bars).drop("ticker"))
        == expected
    )


def test_verdict_changes_when_a_feed_stops_and_resumes(spark):
    bars = make_df(
        spark,
        history("A", [1], MONDAY) + history("A", [1], THURSDAY) + history("B", [1] * 5),
    )
    verdicts = compute_verdicts_as_of(
        bars, universe_of(spark, "AB"), [TUESDAY, WEDNESDAY, THURSDAY, FRIDAY]
    )
    expected = [
        ("A", WEDNESDAY, "failed", 1, "fresh"),
        ("A", FRIDAY, "recovered", 2, "fresh"),
    ]
    assert collect_sorted(find_verdict_changes(verdicts)) == expected


def test_threshold_sweep_counts_moves_at_or_above_each_threshold(spark):
    bars = make_df(
        spark,
        history("A", [100, None, 150, 187.5])
        + history("B", [0, 0, 1])
        + history("C", [1, 9]),
    )
    sweep = sweep_move_thresholds(bars, universe_of(spark, "AB"), percents=[25, 50, 55])
    assert collect_sorted(sweep) == [(25, 3, 2), (50, 2, 2), (55, 1, 1)]


def test_consensus_selects_majority_close_and_breaks_ties_by_source_order(spark):
    closes = {"z": [99, 1, 0], "y": [5, 2, None], "x": [5, 3, 4]}
    consensus = select_consensus_bars(
        {
            source: make_raw_df(spark, history("A", prices))
            for source, prices in closes.items()
        }
    )
    expected = [
        (WEDNESDAY, 5, "y", 3, 2),
        (THURSDAY, 1, "z", 3, 1),
        (FRIDAY, 4, "x", 1, 1),
    ]
    assert (
        collect_sorted(consensus, "date", "close", "source", "n_offers", "n_agreeing")
        == expected
    )
