"""Test bar cleaning and price calculations against hand-computed results."""

import math
from datetime import date

import pytest

from barwarden.operators import adjustments, cleaning_findings
from barwarden.operators.cleaning import clean_bars
from barwarden.operators.deduplication import (
    build_version_history,
    deduplicate_by_first_arrival,
)
from barwarden.operators.gaps import find_calendar_gaps
from barwarden.operators.returns import compute_daily_returns
from barwarden.operators.selection import universe_of
from barwarden.profiles import GUIDE
from barwarden.sources.dataset import Dataset
from tests.comparison import assert_same_table
from tests.frames import CLOCK, FRIDAY, column, history, make_raw_df, weekdays


def get_cleaning_report(spark, rows):
    return cleaning_findings.cleaning_report(
        deduplicate_by_first_arrival(make_raw_df(spark, rows)),
        universe_of(spark, ["A"]),
    ).first()


def test_deduplication_keeps_entire_first_row_including_nulls(spark):
    raw = make_raw_df(spark, history("A", [10], open=None) + history("A", [11], open=5))
    assert [(bar.open, bar.close) for bar in clean_bars(raw, CLOCK).collect()] == [
        (None, 10)
    ]


def test_leading_nulls_are_preserved_unless_backward_filled(spark):
    rows = history("A", [None, 10, math.nan, 12])
    raw = make_raw_df(spark, rows + history("NEVER", [None]))
    assert column(clean_bars(raw, CLOCK), "close") == [None, 10, 10, 12, None]
    assert column(clean_bars(raw, CLOCK, GUIDE), "close") == [10, 10, 10, 12]
    assert get_cleaning_report(spark, rows).close_imputed == 2


def test_imputed_cells_report_their_source(spark):
    deduplicated = deduplicate_by_first_arrival(
        make_raw_df(spark, history("A", [None, 10, None, None], open=1, high=1, low=1))
    )
    cells = cleaning_findings.find_imputed_cells(deduplicated).orderBy("date").collect()
    source_date = weekdays(4)[1]
    assert [cell[3:] for cell in cells] == [
        (None, None, None),
        (source_date, 10, 1),
        (source_date, 10, 2),
    ]


def test_missing_dividend_column_defaults_to_zero(spark):
    assert (
        clean_bars(make_raw_df(spark, history("A", [10])).drop("dividend"), CLOCK)
        .first()
        .dividend
        == 0
    )


def test_null_volume_is_stored_as_zero_but_not_flagged_as_low(spark):
    rows = [
        {**bar, "volume": volume}
        for bar, volume in zip(history("A", [1] * 4), [99, 100, None, 0], strict=True)
    ]
    assert column(clean_bars(make_raw_df(spark, rows), CLOCK), "volume") == [
        99,
        100,
        0,
        0,
    ]
    assert get_cleaning_report(spark, rows).low_volume_days == 2


def test_returns_around_zero_closes(spark):
    rows = history("A", [10, 0, 0, 5])
    returns = compute_daily_returns(
        deduplicate_by_first_arrival(make_raw_df(spark, rows))
    )
    assert column(returns, "daily_return") == [None, -1, None, math.inf]
    assert column(returns, "reverse_return") == [math.inf, None, -1, None]
    assert get_cleaning_report(spark, rows).price_outliers == 2


def test_move_equal_to_threshold_is_not_an_outlier(spark):
    assert get_cleaning_report(spark, history("A", [100, 150])).price_outliers == 0


def test_weekend_bar_does_not_offset_a_gap(spark):
    rows = [{"ticker": "A", "date": date(2024, 1, day)} for day in (5, 6, 9)]
    assert get_cleaning_report(spark, rows).missing_trading_days == 1
    assert column(find_calendar_gaps(make_raw_df(spark, rows)), "date") == [
        date(2024, 1, 8)
    ]


def test_ticker_without_bars_reports_zeros(spark):
    assert set(get_cleaning_report(spark, history("OTHER", [1]))[1:]) == {0}


def test_cleaning_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    raw = Dataset(spark, awkward_dir)["raw_bars"]
    shuffled = raw.repartition(7).sortWithinPartitions(-raw.ingest_seq)
    assert_same_table(clean_bars(shuffled, CLOCK), clean_bars(raw, CLOCK).toArrow())


def test_reverting_to_earlier_values_creates_new_version(spark):
    deliveries = [(1, 10), (2, 10), (3, 11), (3, 99), (4, 10)]
    raw = make_raw_df(
        spark,
        [
            {"ticker": "A", "date": FRIDAY, "delivery_id": id_, "close": close}
            for id_, close in deliveries
        ],
    )
    versions = (
        build_version_history(raw)
        .orderBy("version_no")
        .select("close", "from_delivery", "to_delivery")
    )
    assert versions.collect() == [(10, 1, 3), (11, 3, 4), (10, 4, None)]


def test_corporate_actions_adjust_only_earlier_dates(spark):
    rows = history("A", [100, 50, 49])
    rows[1]["stock_splits"], rows[2]["dividend"] = 2, 1
    adjusted = adjustments.back_adjust(
        deduplicate_by_first_arrival(make_raw_df(spark, rows))
    )
    assert column(adjusted, "factor") == pytest.approx([0.49, 0.98, 1])
    assert column(adjusted, "adjusted_close") == pytest.approx([49, 49, 49])
