"""Per-ticker coverage of the stored bars, compared with the requested universe and the raw provider data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import NEW_YORK_CLOSE, Clock, MarketClose
from barwarden.functions.dates import (
    business_day_count,
    hours_between,
    market_close_utc,
    utc_literal,
)
from barwarden.functions.text import folded_symbol
from barwarden.operators.deduplication import deduplicate_by_latest_delivery
from barwarden.operators.selection import distinct_tickers
from barwarden.schemas import KEY


def ticker_spans(bars: DataFrame) -> DataFrame:
    """Return the row count and the first and last date of each ticker."""
    return bars.groupBy("ticker").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )


def count_sessions_in_span(bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Count each ticker's distinct dates in ``bars`` within its date range from ``ticker_spans``."""
    return (
        bars.join(spans, "ticker")
        .where("date BETWEEN first_date AND last_date")
        .groupBy("ticker", "first_date", "last_date")
        .agg(F.expr("count(DISTINCT date) AS n_sessions"))
    )


def universe_coverage(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Classify each requested or stored ticker as ``covered``, ``no_data`` or ``not_requested``, with its date range."""
    requested = distinct_tickers(universe).selectExpr("ticker", "true AS requested")
    return requested.join(ticker_spans(bars), "ticker", "full").selectExpr(
        "ticker",
        "CASE WHEN n_rows IS NULL THEN 'no_data' WHEN requested THEN 'covered' ELSE 'not_requested' END AS coverage",
        "coalesce(n_rows, 0) AS n_rows",
        "first_date",
        "last_date",
    )


def staleness(
    bars: DataFrame,
    universe: DataFrame,
    clock: Clock,
    target_hours: float = 24,
    stale_hours: float = 72,
    market_close: MarketClose = NEW_YORK_CLOSE,
) -> DataFrame:
    """Return the age of each universe ticker's latest bar, in weekdays missed before today and hours since its close."""
    latest_dates = bars.groupBy("ticker").agg(F.expr("max(date) AS latest_date"))
    hours = hours_between(
        market_close_utc(F.col("latest_date"), market_close), utc_literal(clock.now)
    )
    weekdays_behind = business_day_count(
        F.date_add("latest_date", 1), F.lit(clock.as_of - timedelta(1))
    )
    band = (
        F.when(hours.isNull(), "no_data")
        .when(hours < target_hours, "current")
        .when(hours > stale_hours, "stale")
    )
    return (
        distinct_tickers(universe)
        .join(latest_dates, "ticker", "left")
        .select(
            "ticker",
            "latest_date",
            F.when(weekdays_behind < 0, 0)
            .otherwise(weekdays_behind)
            .alias("weekdays_behind"),
            hours.alias("hours_old"),
            band.otherwise("aging").alias("band"),
        )
    )


def find_symbol_variants(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Find tickers skipped on load that differ from a universe ticker only in character width, case or whitespace."""
    normalised = folded_symbol("ticker").alias("folded")
    symbol_lookup = universe.groupBy(normalised).agg(
        F.expr("min(ticker) AS universe_ticker")
    )
    return (
        ticker_spans(raw)
        .join(universe, "ticker", "left_anti")
        .select("*", normalised)
        .join(symbol_lookup, "folded")
        .select("ticker", "universe_ticker", "n_rows", "first_date", "last_date")
    )


def reconcile(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Count unmatched dates and equal and differing closes per ticker, with the median raw-to-stored close ratio.

    A ratio that deviates from 1 means that the provider has restated the history, usually after a split.
    """
    source = deduplicate_by_latest_delivery(raw).selectExpr(
        *KEY, "close AS sent_close", "true AS is_sent"
    )
    target = stored.selectExpr(
        *KEY, "nanvl(close, NULL) AS stored_close", "true AS is_stored"
    )
    comparable = "least(sent_close, stored_close) > 0 AND greatest(sent_close, stored_close) < double('inf')"
    return (
        source.join(target, list(KEY), "full")
        .groupBy("ticker")
        .agg(
            F.expr("count_if(is_stored IS NULL) AS only_raw"),
            F.expr("count_if(is_sent IS NULL) AS only_stored"),
            F.expr(
                "count_if(is_sent AND is_stored AND sent_close <=> stored_close) AS same_close"
            ),
            F.expr(
                "count_if(is_sent AND is_stored AND NOT sent_close <=> stored_close) AS different_close"
            ),
            F.expr(
                f"median(IF({comparable}, sent_close / stored_close, NULL)) AS median_ratio"
            ),
        )
    )
