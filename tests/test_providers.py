"""Tests for fetching bars through a download function. All vendors, errors and bars are synthetic."""

import sys
import time
import uuid
from datetime import date

import pandas as pd
import pytest
from pyspark import TaskContext, cloudpickle
from barwarden.profiles import GUIDE, SHIPPED, FetchOutcome
from tests.frames import CLOCK

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATES = SHIPPED.dates(CLOCK.as_of)


def logged_calls(log_dir, ticker="*"):
    """Return the sorted (start, end) timestamps of the logged requests for a ticker."""
    return sorted(
        tuple(map(float, path.read_text().split()))
        for path in log_dir.glob(f"{ticker}.*")
    )


def download(log_dir, ticker, start, end, interval):
    """Simulate the vendor response named by ``ticker`` and log each request in ``log_dir``."""
    assert (start, end, interval) == (date(2020, 1, 1), date(2024, 3, 11), "1d")
    prior_attempts = len(logged_calls(log_dir, ticker))
    started_at = time.time()
    time.sleep(0.02)
    (log_dir / f"{ticker}.{uuid.uuid4().hex}").write_text(f"{started_at} {time.time()}")
    if ticker == "BROKEN" or (ticker == "FLAKY" and prior_attempts < 2):
        raise ConnectionError("connection reset")
    if ticker in ("EMPTY", "MALFORMED"):
        return pd.DataFrame(columns=["Open" if ticker == "EMPTY" else "Message"])
    if ticker == "UNDATED":
        return pd.DataFrame({"Close": [1.0]})
    timestamps = pd.DatetimeIndex(
        ["2024-03-08 23:00", None, "2024-03-11"], tz="America/New_York"
    )
    columns = pd.MultiIndex.from_product(
        [["Adj. Close", "Close", "Currency"], [ticker]]
    )
    return pd.DataFrame([[9, "10", "XTS"]] * 3, timestamps, columns)


def download_by_task(log_dir, *request_args):
    task_log_dir = log_dir / str(TaskContext.get().partitionId())
    task_log_dir.mkdir(exist_ok=True)
    return download(task_log_dir, *request_args)


def test_retry_backoff_per_profile():
    assert [
        SHIPPED.retry.pause_after(attempt, FetchOutcome.ERROR) for attempt in (1, 2, 3)
    ] == [5, 10, 0]
    assert [
        GUIDE.retry.pause_after(attempt, FetchOutcome.ERROR) for attempt in (1, 2, 3)
    ] == [1, 2, 4]
    assert [
        GUIDE.retry.pause_after(attempt, FetchOutcome.EMPTY) for attempt in (1, 2, 3)
    ] == [1, 1, 1]
