"""Queries for a data viewer: bars by ticker and date range, and closing prices for charts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.joins import salted_join
from barwarden.operators.selection import (
    distinct_tickers,
    filter_to_universe,
    get_latest_bars,
    with_row_number,
    with_recency,
)
from barwarden.schemas import KEY

_PAGE_ROWS = 32
# The years 1 to 9999 have fewer than 2^22 days.
_DATE_BITS = 22


def query_bars(
    bars: DataFrame, tickers: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return the bars for ``tickers`` in an inclusive date range, ordered by ticker and descending date."""
    predicate = F.col("ticker").isin(list(tickers)) & F.col("date").between(start, end)
    return bars.where(predicate).orderBy("ticker", F.desc("date"))


def explode_requested_tickers(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct symbol in its ``tickers`` list."""
    return requests.selectExpr(
        "request_id",
        "start_date",
        "end_date",
        "explode(array_distinct(tickers)) AS ticker",
    )


def query_bars_batch(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the bars for every request, numbered within each request by ticker and descending date.

    The result can be far larger than both inputs, so it is neither shuffled nor sorted. A ticker's dates determine
    which slice of its history a request covers, and row numbers are derived from the slice lengths. Bars are then
    joined on ticker and page, which also spreads hot tickers across tasks. Dates outside the overall requested range
    are not read, and unrequested tickers are filtered out first.
    """
    ticker_requests = explode_requested_tickers(
        requests.where("start_date <= end_date")
    )
    min_date, max_date = ticker_requests.selectExpr(
        "string(min(start_date))", "string(max(end_date))"
    ).first()
    within_bounds = F.col("date").between(
        F.lit(min_date).cast("date"), F.lit(max_date).cast("date")
    )
    bars = filter_to_universe(
        bars.where(within_bounds), distinct_tickers(ticker_requests)
    )
    dates = bars.groupBy("ticker").agg(
        F.expr("sort_array(collect_list(date), false) AS dates")
    )
    pages = (
        salted_join(ticker_requests, dates, "ticker", spread_by="request_id")
        .selectExpr(
            "request_id",
            "ticker",
            f"{_count_leading_dates('> end_date')} AS skipped",
            f"{_count_leading_dates('>= start_date')} AS through",
        )
        .selectExpr(
            "*",
            "sum(through - skipped) OVER (PARTITION BY request_id ORDER BY ticker) AS last_row_no",
        )
        .where("skipped < through")
        .selectExpr(
            "*",
            f"explode(sequence((skipped + 1) DIV {_PAGE_ROWS}, through DIV {_PAGE_ROWS})) AS page",
        )
    )
    return (
        with_recency(bars)
        .selectExpr("*", f"recency DIV {_PAGE_ROWS} AS page")
        .join(pages, ["ticker", "page"])
        .where("recency > skipped AND recency <= through")
        .selectExpr(
            "request_id", "last_row_no - (through - recency) AS row_no", *bars.columns
        )
    )


def price_series(bars: DataFrame, universe: DataFrame, points: int = 30) -> DataFrame:
    """Return the latest ``points`` closes, as stored, for each universe ticker, numbered oldest first."""
    latest_bars = get_latest_bars(bars, points).join(
        distinct_tickers(universe), "ticker"
    )
    return with_row_number(latest_bars).selectExpr(
        *KEY, "row_no + 1 AS point_no", "close"
    )


def _count_leading_dates(comparison: str) -> str:
    """Build a SQL expression that uses binary search to count the descending ``dates`` satisfying a lower bound."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(_DATE_BITS)))
    predicate = f"get(dates, found + step - 1) {comparison}"
    return f"aggregate(array({steps}), 0, (found, step) -> IF({predicate}, found + step, found))"
