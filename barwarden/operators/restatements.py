"""Detect and rebase price histories that the provider has restated, such as after a split or dividend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.schemas import KEY, PRICES

_IS_COMPARABLE = (
    "close > 0 AND sent.close > 0 AND greatest(close, sent.close) < double('inf')"
)


def find_restated_tickers(
    provider_bars: DataFrame,
    stored_bars: DataFrame,
    min_dates: int = 5,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find tickers whose ``factor``, the median provider-to-stored close ratio, is not within ``tolerance`` of 1.

    ``provider_bars`` has one row per key. ``n_dates`` counts the dates on which both closes are positive and finite.
    Only those dates are used, and a ticker needs at least ``min_dates`` of them. Unlike the mean, the median is
    robust to a few corrected closes.
    """
    return (
        stored_bars.join(_select_provider_prices(provider_bars), list(KEY))
        .where(_IS_COMPARABLE)
        .groupBy("ticker")
        .agg(
            F.expr("median(sent.close / close) AS factor"),
            F.expr("count(*) AS n_dates"),
        )
        .where(
            (F.col("n_dates") >= min_dates) & (F.abs(F.col("factor") - 1) > tolerance)
        )
    )


def rebase_prices(
    stored_bars: DataFrame, provider_bars: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return the stored bars of the tickers in ``factors``, adjusted to the new price basis.

    Where the closes are comparable, non-null provider prices take precedence. Other prices are scaled by ``factor``.
    """
    rebased_prices = {
        price: F.expr(
            f"coalesce(IF(is_comparable, sent.{price}, NULL), {price} * factor)"
        )
        for price in PRICES
    }
    return (
        stored_bars.join(factors.select("ticker", "factor"), "ticker")
        .join(_select_provider_prices(provider_bars), list(KEY), "left")
        .withColumn("is_comparable", F.expr(_IS_COMPARABLE))
        .withColumns(rebased_prices)
        .select(*stored_bars.columns)
    )


def _select_provider_prices(provider_bars: DataFrame) -> DataFrame:
    return provider_bars.select(*KEY, F.struct(*PRICES).alias("sent"))
