"""Tests for the number of shuffles needed to load bars into the table."""

from barwarden.operators.selection import universe_of
from barwarden.plans.daily import DailyJob
from barwarden.sources.files import FileSource
from tests.frames import CLOCK, column, history, make_raw_df


def test_daily_run_does_not_shuffle_between_cleaning_and_write(
    spark, tmp_path, warehouse, write_plans
):
    tickers = [f"T{index}" for index in range(40)]
    rows = [
        bar
        for ticker in tickers
        for bar in history(ticker, [1, None]) + history(ticker, [9])
    ]
    make_raw_df(spark, rows).write.parquet(str(tmp_path / "raw"))
    job = DailyJob(
        FileSource(str(tmp_path / "raw")), universe_of(spark, tickers), warehouse, CLOCK
    )
    job.run()
    assert [plan.count("Exchange hashpartitioning") for plan in write_plans] == [2]
    assert column(job.table.read(), "close") == [1] * 80
    assert len(job.table.read().inputFiles()) == len(job.table.contents().homes) == 8
