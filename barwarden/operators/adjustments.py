"""Price adjustment and resampling. The input has one row per ticker and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwarden.functions.numbers import finite_or_null, is_finite
from barwarden.operators.cleaning import fill_both_ways, fill_forward, truncate_volume
from barwarden.operators.deduplication import replace_nan_with_null
from barwarden.operators.returns import with_previous_bar
from barwarden.schemas import KEY, PRICES

INTERVAL_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale the OHLC prices by ``factor``, which is ``adj_close / close`` or 1.0 where that is undefined."""
    return _apply_adjustment_factor(
        bars.withColumn("factor", finite_or_null(F.try_divide("adj_close", "close"))),
        F.isnotnull("factor"),
    )


def adjust_history(bars: DataFrame) -> DataFrame:
    """Adjust prices for a load like ``adjust_prices``, but forward-fill and then backward-fill missing factors.

    A factor is missing unless both ``close`` and ``adj_close`` are positive and finite.
    """
    has_factor = (
        F.expr("close > 0 AND adj_close > 0")
        & is_finite("close")
        & is_finite("adj_close")
    )
    bars_with_factor = bars.withColumn(
        "factor", F.when(has_factor, F.col("adj_close") / F.col("close"))
    )
    return replace_nan_with_null(
        _apply_adjustment_factor(
            fill_both_ways(bars_with_factor, ["factor"]), has_factor
        )
    )


def _apply_adjustment_factor(bars: DataFrame, has_own_factor: Column) -> DataFrame:
    """Scale prices by ``factor``. Bars with their own factor use ``adj_close`` directly to avoid rounding error."""
    factor = F.coalesce("factor", F.lit(1.0))
    scaled = {price: F.col(price) * factor for price in PRICES}
    scaled["close"] = F.when(
        has_own_factor & is_finite("close"), F.col("adj_close")
    ).otherwise(scaled["close"])
    return bars.withColumns({**scaled, "factor": factor})


def back_adjust(bars: DataFrame) -> DataFrame:
    """Adjust each close for the ticker's later splits and dividends, and compare it with the provider's ``adj_close``.

    A corporate action only adjusts earlier dates. A ``provider_ratio`` far from 1 suggests one side missed an action.
    """
    finite_bars = bars.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name in ("close", "adj_close", "dividend", "stock_splits")
        }
    )
    daily_factor = F.expr(
        "IF(stock_splits > 0, 1 / stock_splits, 1D)"
        " * IF(dividend > 0 AND dividend < previous_close, 1 - dividend / previous_close, 1D)"
    )
    later_bars = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_previous_bar(fill_forward(finite_bars, ["close"]))
        .withColumn(
            "factor", F.coalesce(F.product(daily_factor).over(later_bars), F.lit(1.0))
        )
        .selectExpr(
            *KEY,
            "factor",
            "close * factor AS adjusted_close",
            "IF(adj_close > 0 AND close * factor > 0, adj_close / (close * factor), NULL) AS provider_ratio",
        )
    )


def roll_up(daily_bars: DataFrame, interval: str) -> DataFrame:
    """Aggregate unimputed daily bars into one unimputed bar per period, dated on the period's first calendar day."""
    extra_aggs = {
        "adj_close": F.expr("max_by(adj_close, IF(adj_close IS NULL, NULL, date))"),
        "stock_splits": F.coalesce(
            F.product(F.expr("IF(stock_splits > 0, stock_splits, NULL)")), F.lit(0.0)
        ),
        "copies": F.expr("1 + sum(copies - 1)"),
    }
    return resample(
        truncate_volume(daily_bars), [interval], **extra_aggs
    ).withColumnRenamed("period_start", "date")


def resample(
    bars: DataFrame, intervals: Sequence[str] = ("1wk", "1mo"), **extra_aggs: Column
) -> DataFrame:
    """Resample daily bars to the given intervals in one pass. Weeks start on Monday; partial periods are included.

    A total volume that overflows 64 bits becomes null. ``extra_aggs`` are additional aggregates, keyed by column name.
    """
    periods = ", ".join(
        f"'{interval}', trunc(date, '{INTERVAL_UNITS[interval]}')"
        for interval in intervals
    )
    return (
        replace_nan_with_null(bars)
        .selectExpr(
            "*", f"stack({len(intervals)}, {periods}) AS (bar_interval, period_start)"
        )
        .groupBy("bar_interval", "ticker", "period_start")
        .agg(
            F.expr("min_by(open, IF(open IS NULL, NULL, date)) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, IF(close IS NULL, NULL, date)) AS close"),
            F.expr(
                "try_cast(sum(CAST(coalesce(volume, 0) AS DECIMAL(19))) AS BIGINT) AS volume"
            ),
            F.expr("sum(coalesce(dividend, 0D)) AS dividend"),
            F.expr("count(*) AS n_bars"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
