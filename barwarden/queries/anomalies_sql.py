"""DuckDB SQL reference queries for the functions in ``queries.anomalies`` that have exact results."""

from barwarden.queries.cleaning_sql import returns_sql
from barwarden.queries.common_sql import (
    BY_DATE,
    LATEST_DELIVERIES,
    PRICES,
    STORED_WITHOUT_NAN,
)

_USABLE_CLOSES = f"""(
    SELECT ticker, date, close, row_number() OVER w - 1 AS position, date - lag(date) OVER w AS gap_days,
           close / lag(close) OVER w - 1 AS daily_return, ln(close / lag(close) OVER w) AS log_return
    FROM stored_bars WHERE close > 0 AND isfinite(close) WINDOW w AS {BY_DATE})"""

FLAT_PRICE_RUNS = f"""
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_bars, close, bool_or(newest) AS ongoing
FROM (SELECT *, date = max(date) OVER (PARTITION BY ticker) AS newest,
             row_number() OVER {BY_DATE} - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
      FROM {STORED_WITHOUT_NAN})
WHERE close IS NOT NULL GROUP BY ticker, close, run HAVING count(*) >= 5"""

LAST_GOOD_CLOSE_FILTER = f"""
WITH RECURSIVE usable AS MATERIALIZED {_USABLE_CLOSES},
walk AS (
    SELECT ticker, position, date, close, 0 AS streak, date AS good_date, close AS good_close
    FROM usable WHERE position = 0
    UNION ALL
    SELECT ticker, position, date, close, CASE WHEN rejected THEN streak + 1 ELSE 0 END,
           CASE WHEN rejected THEN good_date ELSE date END, CASE WHEN rejected THEN good_close ELSE close END
    FROM (SELECT usable.*, streak, good_date, good_close,
                 streak < 3 AND abs(usable.close / good_close - 1) > 0.5 AS rejected
          FROM walk JOIN usable ON usable.ticker = walk.ticker AND usable.position = walk.position + 1))
SELECT ticker, date, close, good_date, good_close FROM walk WHERE streak > 0"""

VOLATILITY_SCALED_ALERTS = f"""
WITH RECURSIVE usable AS MATERIALIZED {_USABLE_CLOSES},
walk AS (
    SELECT ticker, 21 AS position, avg(log_return * log_return) AS variance FROM usable WHERE position <= 20 GROUP BY 1
    UNION ALL
    SELECT ticker, position + 1, 0.94 * variance + 0.06 * log_return * log_return
    FROM walk JOIN usable USING (ticker, position))
SELECT ticker, date, log_return, greatest(sqrt(variance), 0.001) AS volatility, log_return / volatility AS z_score
FROM walk JOIN usable USING (ticker, position) WHERE abs(z_score) > 6"""

SIGMA_CLIPPED_OUTLIERS = f"""
WITH RECURSIVE passes AS (
    SELECT ticker, date, log_return, 0 AS round_no, 0::DOUBLE AS z_score, true AS goes_on
    FROM {_USABLE_CLOSES} WHERE position > 0
    UNION ALL
    SELECT *, bool_or(abs(z_score) > 4) OVER (PARTITION BY ticker)
    FROM (SELECT ticker, date, log_return, round_no + 1,
                 (log_return - avg(log_return) OVER whole) / nullif(stddev_samp(log_return) OVER whole, 0) AS z_score
          FROM passes WHERE goes_on AND abs(passes.z_score) <= 4
          WINDOW whole AS (PARTITION BY ticker)
          QUALIFY count(*) OVER whole >= 20 AND stddev_samp(log_return) OVER whole >= 1e-12))
SELECT ticker, date, log_return, round_no, z_score FROM passes WHERE abs(z_score) > 4"""

EXTREME_MOVE_CAUSES = f"""
WITH sent AS {LATEST_DELIVERIES},
moves AS (
    SELECT *, lag(close, 2) OVER {BY_DATE} AS close_before
    FROM {returns_sql(f"(SELECT * FROM {STORED_WITHOUT_NAN} WHERE close IS NOT NULL)")})
SELECT move.ticker, move.date, previous_date, previous_close, move.close, daily_return,
       CASE WHEN move.close <= 0 OR previous_close <= 0 THEN 'invalid_price'
            WHEN abs(move.close * this.stock_splits / previous_close - 1) <= 0.2 THEN 'split'
            WHEN abs(this.close / prior.close - 1) <= 0.2 THEN 'restated'
            WHEN abs(next_close / previous_close - 1) <= 0.2 THEN 'spike'
            WHEN abs(move.close / close_before - 1) <= 0.2 THEN 'rebound'
            WHEN move.date - previous_date > 30 THEN 'long_gap' ELSE 'unexplained' END AS cause
FROM moves move
LEFT JOIN sent this ON this.ticker = move.ticker AND this.date = move.date
LEFT JOIN sent prior ON prior.ticker = move.ticker AND prior.date = previous_date
WHERE abs(daily_return) >= 0.5"""

MIRRORED_TICKER_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT one.ticker, other.ticker AS partner
    FROM {STORED_WITHOUT_NAN} one JOIN {STORED_WITHOUT_NAN} other USING (date, {PRICES}, volume)
    WHERE one.ticker != other.ticker AND volume > 0 GROUP BY 1, 2 HAVING count(*) >= 5),
reach AS (
    SELECT ticker, ticker AS member FROM links
    UNION SELECT reach.ticker, partner FROM reach JOIN links ON links.ticker = member)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS n_links
FROM reach GROUP BY ticker"""

MARKET_MODEL_FIT = f"""
WITH paired AS (
    SELECT ticker, daily_return, avg(daily_return) OVER (PARTITION BY date) AS market
    FROM {_USABLE_CLOSES} WHERE gap_days <= 4 AND abs(daily_return) < 0.5
    QUALIFY count(*) OVER (PARTITION BY date) >= 5),
fits AS (
    SELECT ticker, count(*) AS n_obs, regr_intercept(daily_return, market) AS alpha,
           regr_slope(daily_return, market) AS beta
    FROM paired GROUP BY ticker HAVING count(*) >= 30 AND min(market) < max(market))
SELECT ticker, n_obs, alpha, beta, sqrt(sum(pow(daily_return - alpha - beta * market, 2)) / (n_obs - 2)) AS residual_sd
FROM fits JOIN paired USING (ticker) GROUP BY ticker, n_obs, alpha, beta"""
