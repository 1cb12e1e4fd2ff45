"""Market-wide baseline statistics for evaluating individual bars and deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.returns import compute_usable_returns

# HyperLogLog sketches with 2^14 buckets have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the monthly count, maximum and approximate quantiles of absolute returns.

    The quantiles have a relative rank error of 1 / ``accuracy``.
    """
    return (
        compute_usable_returns(bars)
        .groupBy(F.expr("trunc(date, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS n_moves"),
            F.expr("max(abs(daily_return)) AS max_move"),
            F.expr(
                f"percentile_approx(abs(daily_return), array(0.5, 0.95, 0.99), {accuracy:d}) AS quantiles"
            ),
        )
        .selectExpr(
            "month_start",
            "n_moves",
            "max_move",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )


def profile_deliveries(raw_bars: DataFrame) -> DataFrame:
    """Compute each delivery's row count and approximate distinct counts of tickers, keys and cumulative keys.

    Only fixed-size sketches are shuffled, and the running total merges one sketch per delivery.
    """

    def build_sketch_sql(columns: str) -> str:
        return f"hll_sketch_agg(IF(ticker IS NULL OR date IS NULL, NULL, xxhash64({columns})), {_HLL_LG_CONFIG_K})"

    return (
        raw_bars.groupBy("delivery_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"hll_sketch_estimate({build_sketch_sql('ticker')}) AS n_tickers"),
            F.expr(f"{build_sketch_sql('ticker, date')} AS keys"),
        )
        .selectExpr(
            "delivery_id",
            "n_rows",
            "n_tickers",
            "hll_sketch_estimate(keys) AS n_keys",
            "hll_sketch_estimate(hll_union_agg(keys) OVER (ORDER BY delivery_id)) AS keys_so_far",
        )
    )


def fit_market_model(
    bars: DataFrame,
    max_gap_days: int = 4,
    max_return: float = 0.5,
    min_tickers: int = 5,
    min_days: int = 30,
) -> DataFrame:
    """Fit a least-squares regression of each ticker's daily return on the equal-weighted market return.

    Extreme returns and returns over long gaps are excluded so that bad bars do not bias the baseline.
    """
    returns = compute_usable_returns(bars).where(
        (F.datediff("date", "previous_date") <= max_gap_days)
        & (F.abs("daily_return") < max_return)
    )
    market_returns = (
        returns.groupBy("date")
        .agg(
            F.expr("avg(daily_return) AS market_return"),
            F.expr("count(*) AS n_tickers"),
        )
        .where(f"n_tickers >= {min_tickers:d}")
    )
    # Safe to broadcast: at most one narrow row per calendar day, regardless of the number of tickers.
    with_coefficients = returns.join(F.broadcast(market_returns), "date").selectExpr(
        "*",
        "regr_intercept(daily_return, market_return) OVER (PARTITION BY ticker) AS alpha",
        "regr_slope(daily_return, market_return) OVER (PARTITION BY ticker) AS beta",
    )
    return (
        with_coefficients.groupBy("ticker")
        .agg(
            F.expr("count(*) AS n_obs"),
            F.expr("min(market_return) < max(market_return) AS varies"),
            F.expr("first(alpha) AS alpha"),
            F.expr("first(beta) AS beta"),
            F.expr(
                "sum(pow(daily_return - alpha - beta * market_return, 2)) AS squared_residuals"
            ),
        )
        .where(f"varies AND n_obs >= {max(min_days, 3):d}")
        .selectExpr(
            "ticker",
            "n_obs",
            "alpha",
            "beta",
            "sqrt(squared_residuals / (n_obs - 2)) AS residual_sd",
        )
    )
