"""Bar-to-bar return calculations. Inputs must have one row per ticker and date; date gaps are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.functions.numbers import simple_return
from barwarden.operators.cleaning import fill_forward
from barwarden.operators.selection import OLDEST_FIRST, with_row_number
from barwarden.schemas import KEY


def with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add the ``previous_date`` and ``previous_close`` of the same ticker."""
    return bars.selectExpr(
        "*",
        f"lag(date) OVER ({OLDEST_FIRST}) AS previous_date",
        f"lag(close) OVER ({OLDEST_FIRST}) AS previous_close",
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add the previous bar's date and close, and ``daily_return``, the simple return relative to that close."""
    return with_previous_bar(bars).withColumn(
        "daily_return", simple_return(F.col("close"), F.col("previous_close"))
    )


def with_reverse_return(bars: DataFrame) -> DataFrame:
    """Add ``reverse_return``, the simple return relative to the next close, as if rows were sorted newest first."""
    next_close = F.expr(f"lead(close) OVER ({OLDEST_FIRST})")
    return bars.withColumn("reverse_return", simple_return(F.col("close"), next_close))


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's per-ticker row number, forward-filled close, and daily and reverse returns."""
    returns = with_reverse_return(
        with_daily_return(with_row_number(fill_forward(bars, ["close"])))
    )
    return returns.select(*KEY, "row_no", "close", "daily_return", "reverse_return")


def filter_usable_closes(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive, finite close, as only these are valid inputs for statistics."""
    return bars.where("close > 0 AND close < double('inf')")


def compute_usable_returns(bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` and ``log_return`` between consecutive usable closes, keyed by the later date."""
    return (
        with_previous_bar(filter_usable_closes(bars))
        .where("previous_close IS NOT NULL")
        .selectExpr(
            *KEY,
            "previous_date",
            "close / previous_close - 1 AS daily_return",
            "ln(close / previous_close) AS log_return",
        )
    )
