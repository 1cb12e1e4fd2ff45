"""DuckDB SQL equivalents of ``queries.cleaning``."""

from barwarden.queries.common_sql import (
    BY_DATE,
    FIRST_ARRIVALS,
    NOW,
    PRICES,
    RAW_VALUES,
    STORED_WITHOUT_NAN,
    STORED_VALUES,
    TICKERS,
    clean_bars_sql,
    clean_bars_guide_sql,
    for_each_column,
    forward_fill_sql,
    forward_backward_fill_sql,
    nan_to_null,
    deduplicate_sql,
    safe_divide,
    weekdays_between,
)


def returns_sql(bars: str) -> str:
    """Build a subquery of ``bars`` with forward-filled, previous and next closes, plus daily and reverse returns."""
    return f"""(
        SELECT *, {safe_divide("close", "previous_close")} - 1 AS daily_return,
               {safe_divide("close", "next_close")} - 1 AS reverse_return
        FROM (SELECT *, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
                     lead(close) OVER w AS next_close, row_number() OVER w - 1 AS row_no
              FROM (SELECT * EXCLUDE (close), close AS sent_close, {forward_fill_sql("close")} AS close FROM {bars})
              WINDOW w AS {BY_DATE}))"""


DEDUP_KEEP_FIRST = f"""
SELECT ticker, date, ingest_seq, delivery_id, received_at, {RAW_VALUES}, copies FROM {FIRST_ARRIVALS}"""

CLEAN_BARS = f"SELECT * FROM {clean_bars_sql(FIRST_ARRIVALS)}"

CLEAN_BARS_GUIDE = (
    f"SELECT * EXCLUDE (updated_at) FROM {clean_bars_guide_sql(FIRST_ARRIVALS)}"
)

CLEANING_REPORT = f"""
SELECT ticker,
       coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS dupes_removed,
       coalesce(any_value(n_weekdays), 0) - count(*) FILTER (isodow(date) <= 5) AS missing_trading_days,
       count(date) - count(open) AS open_imputed,
       count(date) - count(high) AS high_imputed,
       count(date) - count(low) AS low_imputed,
       count(date) - count(sent_close) AS close_imputed,
       count(*) FILTER (abs(daily_return) > 0.5) AS price_outliers,
       count(*) FILTER (volume < 100) AS low_volume_days,
       count(date) AS clean_rows
FROM {TICKERS}
LEFT JOIN {returns_sql(FIRST_ARRIVALS)} USING (ticker)
LEFT JOIN (SELECT ticker, len({weekdays_between("first_date", "last_date")}) AS n_weekdays
           FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM raw_bars GROUP BY ticker))
     USING (ticker)
GROUP BY ticker"""

MISSING_TRADING_DAYS = f"SELECT ticker, missing_trading_days FROM ({CLEANING_REPORT})"

NULL_COUNTS = f"SELECT ticker, open_imputed, high_imputed, low_imputed, close_imputed FROM ({CLEANING_REPORT})"

IMPUTED_CELLS = f"""
WITH cells AS (
    SELECT ticker, date, unnest(['open', 'high', 'low', 'close']) AS column_name, unnest([{PRICES}]) AS price
    FROM {FIRST_ARRIVALS})
SELECT gap.ticker, gap.date, gap.column_name, origin.date AS source_date, origin.price AS filled_value,
       gap.date - origin.date AS age_days
FROM (SELECT * FROM cells WHERE price IS NULL) gap
ASOF LEFT JOIN (SELECT * FROM cells WHERE price IS NOT NULL) origin
  ON gap.ticker = origin.ticker AND gap.column_name = origin.column_name AND gap.date > origin.date"""

FLAG_PRICE_OUTLIERS = f"""
SELECT ticker, date, previous_date, previous_close, close, daily_return
FROM {returns_sql(FIRST_ARRIVALS)} WHERE abs(daily_return) > 0.5"""

FLAG_LOW_VOLUME = (
    f"SELECT ticker, date, volume FROM {FIRST_ARRIVALS} WHERE volume < 100"
)

DUPLICATE_KEYS = f"""
SELECT ticker, date, count(*) AS cnt, count(DISTINCT delivery_id) AS n_deliveries,
       count(DISTINCT [{PRICES}, volume]) AS n_variants, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM (SELECT * REPLACE ({for_each_column(nan_to_null("@"), RAW_VALUES)}) FROM raw_bars)
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date HAVING count(*) > 1"""

BAR_VERSIONS = f"""
SELECT ticker, date, row_number() OVER w AS version_no, {STORED_VALUES},
       delivery_id AS from_delivery, lead(delivery_id) OVER w AS to_delivery
FROM (SELECT * FROM {deduplicate_sql(key="ticker, date, delivery_id")}
      QUALIFY [{STORED_VALUES}] IS DISTINCT FROM
              lag([{STORED_VALUES}]) OVER (PARTITION BY ticker, date ORDER BY delivery_id))
WINDOW w AS (PARTITION BY ticker, date ORDER BY delivery_id)"""

SORT_BARS = f"SELECT ticker, date, row_number() OVER {BY_DATE} - 1 AS row_no, ingest_seq FROM {FIRST_ARRIVALS}"

FORWARD_FILL = f"SELECT ticker, date, {for_each_column(forward_fill_sql('@'), PRICES)} FROM {FIRST_ARRIVALS}"

FORWARD_BACKWARD_FILL = f"SELECT * EXCLUDE (dividend, stock_splits) FROM {forward_backward_fill_sql(FIRST_ARRIVALS)}"

DROP_NULL_CLOSE = f"{FORWARD_BACKWARD_FILL} WHERE close IS NOT NULL"

DEFAULT_DIVIDEND = (
    f"SELECT ticker, date, coalesce(dividend, 0) AS dividend FROM {FIRST_ARRIVALS}"
)

STAMP_UPDATED_AT = (
    f"SELECT ticker, date, received_at, {NOW} AS updated_at FROM {FIRST_ARRIVALS}"
)

DAILY_RETURNS = f"SELECT ticker, date, row_no, close, daily_return, reverse_return FROM {returns_sql(FIRST_ARRIVALS)}"

DAILY_RETURN = (
    f"SELECT ticker, date, daily_return FROM {returns_sql(STORED_WITHOUT_NAN)}"
)

REVERSE_RETURN = (
    f"SELECT ticker, date, reverse_return FROM {returns_sql(STORED_WITHOUT_NAN)}"
)

ADJUST_PRICES = f"""
SELECT ticker, date, factor, {for_each_column("@ * factor", PRICES)}
FROM (SELECT *, CASE WHEN isfinite(adj_close / nullif(close, 0)) THEN adj_close / close ELSE 1 END AS factor
      FROM {FIRST_ARRIVALS})"""

_FINITE_BARS = f"(SELECT * REPLACE ({for_each_column('CASE WHEN isfinite(@) THEN @ END', RAW_VALUES)}) FROM {FIRST_ARRIVALS})"

BACK_ADJUST_ACTIONS = f"""
WITH steps AS (
    SELECT *, CASE WHEN stock_splits > 0 THEN 1 / stock_splits ELSE 1 END
            * CASE WHEN dividend > 0 AND dividend < previous_close THEN 1 - dividend / previous_close ELSE 1 END AS step
    FROM {returns_sql(_FINITE_BARS)}),
factors AS (
    SELECT bar.ticker, bar.date, bar.close, bar.adj_close, coalesce(product(later.step), 1) AS factor
    FROM steps bar LEFT JOIN (SELECT * FROM steps WHERE step != 1) later
      ON later.ticker = bar.ticker AND later.date > bar.date
    GROUP BY ALL)
SELECT ticker, date, factor, close * factor AS adjusted_close,
       CASE WHEN adj_close > 0 AND close * factor > 0 THEN adj_close / (close * factor) END AS provider_ratio
FROM factors"""

RESAMPLE_BARS = " UNION ALL ".join(
    f"""
    SELECT '{interval}' AS bar_interval, ticker, date_trunc('{unit}', date)::DATE AS period_start,
           first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
           TRY_CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, coalesce(sum(dividend), 0) AS dividend,
           count(*) AS n_bars
    FROM {STORED_WITHOUT_NAN} GROUP BY ticker, period_start"""
    for interval, unit in (("1wk", "week"), ("1mo", "month"))
)
