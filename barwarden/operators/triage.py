"""Classify extreme moves in stored closes by cause, so that only unexplained ones need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.deduplication import (
    deduplicate_by_latest_delivery,
    replace_nan_with_null,
)
from barwarden.operators.returns import with_daily_return
from barwarden.operators.selection import OLDEST_FIRST
from barwarden.schemas import KEY


def classify_extreme_moves(
    stored_bars: DataFrame,
    raw_bars: DataFrame,
    threshold: float = 0.5,
    tolerance: float = 0.2,
    gap_days: int = 30,
) -> DataFrame:
    """Return moves of at least ``threshold`` between non-null stored closes, with the first matching ``cause``.

    ``invalid_price``: either close is zero or negative.
    ``split``: the provider reports a split on that date, and the split-adjusted move is within ``tolerance``.
    ``restated``: the provider's latest closes for the same two dates differ by no more than ``tolerance``.
    ``spike``: the next close reverts to within ``tolerance`` of the previous close.
    ``rebound``: the close reverts to within ``tolerance`` of the close two bars earlier.
    ``long_gap``: the two closes are more than ``gap_days`` apart.
    ``unexplained``: none of the above.
    """

    def within_tolerance_sql(value: str, reference: str) -> str:
        return f"abs(try_divide({value}, {reference}) - 1) <= {tolerance}D"

    extreme_moves = (
        with_daily_return(replace_nan_with_null(stored_bars).where("close IS NOT NULL"))
        .selectExpr(
            *KEY,
            "previous_date",
            "previous_close",
            "close",
            "daily_return",
            f"lag(close, 2) OVER ({OLDEST_FIRST}) AS close_before",
            f"lead(close) OVER ({OLDEST_FIRST}) AS next_close",
        )
        .where(F.abs("daily_return") >= threshold)
    )
    provider_bars = deduplicate_by_latest_delivery(raw_bars).selectExpr(
        "ticker", "date AS sent_date", "close AS sent", "stock_splits"
    )
    cause_sql = f"""CASE WHEN least(close, previous_close) <= 0 THEN 'invalid_price'
                     WHEN {within_tolerance_sql("close * stock_splits", "previous_close")} THEN 'split'
                     WHEN {within_tolerance_sql("sent_close", "sent_previous_close")} THEN 'restated'
                     WHEN {within_tolerance_sql("next_close", "previous_close")} THEN 'spike'
                     WHEN {within_tolerance_sql("close", "close_before")} THEN 'rebound'
                     WHEN datediff(date, previous_date) > {gap_days:d} THEN 'long_gap'
                     ELSE 'unexplained' END"""
    # Look up both dates of a move in a single join so the raw bars are scanned only once.
    return (
        extreme_moves.selectExpr(
            "*", "explode(array(previous_date, date)) AS sent_date"
        )
        .join(provider_bars, ["ticker", "sent_date"], "left")
        .groupBy(*extreme_moves.columns)
        .agg(
            F.expr("max(stock_splits) FILTER (WHERE sent_date = date) AS stock_splits"),
            F.expr("max(sent) FILTER (WHERE sent_date = date) AS sent_close"),
            F.expr(
                "max(sent) FILTER (WHERE sent_date = previous_date) AS sent_previous_close"
            ),
        )
        .selectExpr(
            *KEY,
            "previous_date",
            "previous_close",
            "close",
            "daily_return",
            f"{cause_sql} AS cause",
        )
    )
