"""DuckDB SQL equivalents of ``queries.calendars``."""

from barwarden.queries.common_sql import (
    BY_DATE,
    IN_UNIVERSE,
    STORED_WITHOUT_NAN,
    TICKERS,
    TODAY,
    close_utc,
    hours_between,
    weekdays_between,
)
from barwarden.queries.integrity_sql import ticker_spans_sql

_IS_HOLIDAY = "date IN (SELECT holiday_date FROM holidays)"
_BARS_WITH_CLOSE = f"(SELECT * FROM {STORED_WITHOUT_NAN} WHERE close IS NOT NULL)"


def _span_weekdays_sql(bars: str) -> str:
    return f"(SELECT ticker, unnest({weekdays_between('first_date', 'last_date')}) AS date FROM {ticker_spans_sql(bars)})"


_STORED_WEEKDAYS = f"""(
    SELECT ticker, date, stored_bars.date IS NOT NULL AS has_bar
    FROM {_span_weekdays_sql("stored_bars")} LEFT JOIN stored_bars USING (ticker, date))"""

CALENDAR_GAPS = f"""
SELECT * FROM {_span_weekdays_sql("raw_bars")} ANTI JOIN raw_bars USING (ticker, date) WHERE ticker IS NOT NULL"""

COMPLETENESS_EXCHANGE_CALENDAR = f"""
SELECT ticker, year(date)::INTEGER AS calendar_year, count(*) AS expected_sessions,
       count(*) FILTER (has_bar) AS stored_sessions, stored_sessions / expected_sessions AS completeness,
       completeness > 0.98 AS complete
FROM {_STORED_WEEKDAYS} WHERE {IN_UNIVERSE} AND NOT {_IS_HOLIDAY} GROUP BY 1, 2"""

MARKET_WIDE_GAPS = f"""
SELECT *, CASE WHEN {_IS_HOLIDAY} THEN 'holiday' WHEN missing_share > 0.5 THEN 'outage' ELSE 'normal' END AS day_kind
FROM (SELECT date, count(*) AS active_tickers, count(*) FILTER (has_bar) AS present_tickers,
             count(*) FILTER (NOT has_bar) / count(*) AS missing_share
      FROM {_STORED_WEEKDAYS} WHERE date < {TODAY} GROUP BY date)"""

REFETCH_PLAN = f"""
WITH wanted AS (
    SELECT *, row_number() OVER {BY_DATE} AS session_no
    FROM (SELECT ticker, unnest({weekdays_between("greatest(first_date, DATE '2020-01-01')", f"{TODAY} - 1")}) AS date
          FROM {TICKERS} LEFT JOIN {ticker_spans_sql("stored_bars")} USING (ticker))
    WHERE NOT {_IS_HOLIDAY})
SELECT ticker, min(date) AS start_date, max(date) + 1 AS end_date, count(*) AS n_sessions
FROM (SELECT *, session_no - row_number() OVER {BY_DATE} AS run
      FROM wanted ANTI JOIN {_BARS_WITH_CLOSE} USING (ticker, date))
GROUP BY ticker, run"""

WEEKDAY_ALIGNED_CLOSES = f"""
SELECT slot.ticker, slot.date, origin.close, origin.date AS source_date, has_bar
FROM {_STORED_WEEKDAYS} slot
ASOF LEFT JOIN {_BARS_WITH_CLOSE} origin ON slot.ticker = origin.ticker AND slot.date >= origin.date"""

BAR_SESSION_TIMES = f"""
SELECT ticker, date, list_max({weekdays_between("date - 7", "date - 1")}) AS previous_business_day,
       {close_utc("date")} AS close_utc, len({weekdays_between("previous_date + 1", "date - 1")}) AS weekdays_skipped
FROM (SELECT ticker, date, lag(date) OVER {BY_DATE} AS previous_date FROM stored_bars)"""

PREVIOUS_BUSINESS_DAY = (
    f"SELECT ticker, date, previous_business_day FROM ({BAR_SESSION_TIMES})"
)

MARKET_CLOSE_INSTANT = f"""
SELECT ingest_seq, ticker, date, {close_utc("date")} AS close_utc,
       {hours_between("close_utc", "received_at")} AS hours_after_close
FROM raw_bars"""

BUSINESS_DAY_COUNT = f"""
SELECT *, len({weekdays_between("first_date", "last_date")}) AS n_weekdays FROM {ticker_spans_sql("stored_bars")}"""
