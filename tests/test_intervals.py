"""Tests that incremental loads of weekly and monthly tables match a full load."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from barwarden.clock import DateRange
from barwarden.operators.adjustments import INTERVAL_UNITS
from barwarden.operators.selection import universe_of
from barwarden.plans.daily import DailyJob
from barwarden.plans.intervals import get_period_range, expand_to_full_periods
from barwarden.profiles import GUIDE, SHIPPED
from barwarden.sources.files import FileSource
from tests.comparison import assert_same_table
from tests.frames import CLOCK, FRIDAY, column, make_df, history, make_raw_df


@pytest.fixture
def job_for(spark, tmp_path_factory, warehouse):
    def make_job(rows, interval, **job_kwargs):
        path = str(tmp_path_factory.mktemp("raw") / "bars")
        make_raw_df(spark, rows).write.parquet(path)
        target = replace(warehouse, interval=interval)
        return DailyJob(
            FileSource(path), universe_of(spark, "AB"), target, CLOCK, **job_kwargs
        )

    return make_job


@pytest.mark.parametrize("interval", INTERVAL_UNITS)
def test_period_range_matches_rollup_boundaries(spark, interval):
    dates_df = make_df(
        spark, [{"date": date(2023, 9, 1) + timedelta(offset)} for offset in range(250)]
    )
    for day, start in dates_df.selectExpr(
        "date", f"trunc(date, '{INTERVAL_UNITS[interval]}')"
    ).collect():
        period = get_period_range(day, interval)
        assert (
            start
            == period.start
            <= day
            < period.end
            == get_period_range(period.end, interval).start
        )


@pytest.mark.parametrize(
    ("interval", "asked", "loaded"),
    [
        ("1d", "2024-02-28 2024-03-06", "2024-02-28 2024-03-06"),
        ("1wk", "2024-02-14 2024-02-28", "2024-02-12 2024-03-04"),
        ("1wk", "2024-02-12 2024-02-19", "2024-02-12 2024-02-19"),
        ("1wk", "2020-01-03 2024-03-11", "2020-01-01 2024-03-11"),
        ("1mo", "2024-02-28 2024-03-06", "2024-02-01 2024-03-11"),
        ("1mo", "2024-02-28 2024-02-28", "2024-02-28 2024-02-28"),
        ("3mo", "2019-05-17 2024-03-20", "2019-04-01 2024-03-20"),
    ],
)
def test_date_range_expands_to_full_periods_within_history(interval, asked, loaded):
    asked, loaded = (
        DateRange(*map(date.fromisoformat, text.split())) for text in (asked, loaded)
    )
    assert (
        expand_to_full_periods(asked, interval, SHIPPED.history(CLOCK.as_of)) == loaded
    )


@pytest.mark.parametrize("interval", ["1wk", "1mo"])
def test_partial_reload_matches_full_load(job_for, interval):
    job = job_for(
        history("A", range(1, 61), open=3) + history("B", [5] + [None] * 59), interval
    )
    job.load()
    expected = job.table.read().toArrow()
    replace(job, dates=DateRange(date(2024, 2, 27), date(2024, 2, 29))).load()
    assert_same_table(job.table.read(), expected)
    assert set(column(job.table.read(tickers=["B"]), "close")) == {5}


def test_incremental_load_completes_stored_partial_period(job_for):
    job_for(history("A", [1, 2, 3, 4], date(2024, 3, 6), high=9), "1wk").load()
    job = job_for(history("A", [5, 6, None], FRIDAY, high=7), "1wk")
    assert job.run().cleaning.where("ticker = 'A'").first().clean_rows == 1
    weekly_df = (
        job.table.read().orderBy("date").select("date", "high", "close", "volume")
    )
    assert weekly_df.collect() == [
        (date(2024, 2, 26), 9, 1, 1000),
        (date(2024, 3, 4), 9, 6, 5000),
    ]


def test_rolling_lookback_does_not_truncate_oldest_period(job_for):
    job = job_for(
        history("A", range(1, 61)), "1mo", profile=replace(GUIDE, lookback_days=20)
    )
    for days in (0, 1):
        replace(job, clock=CLOCK.days_later(days)).load()
        assert column(job.table.read(), "volume") == [21_000, 6_000]
