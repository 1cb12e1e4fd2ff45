"""DuckDB SQL equivalents of ``queries.integrity``."""

from barwarden.queries.common_sql import (
    BY_DATE_DESC,
    IN_UNIVERSE,
    LATEST_DELIVERIES,
    STORED_WITHOUT_NAN,
    TICKERS,
    TODAY,
    close_utc,
    hours_between,
    weekdays_between,
)
from barwarden.queries.tables_sql import UPSERT

_EMPTY_BARS = "(SELECT * FROM stored_bars WHERE false)"


def ticker_spans_sql(bars: str) -> str:
    """Build a subquery that returns each ticker's row count and first and last dates."""
    return f"""(
        SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM {bars} GROUP BY 1)"""


def table_counts_sql(bars: str) -> str:
    """Build a subquery that returns the audit counts as a single row."""
    return f"""(
        SELECT count(*) AS table_rows, count(DISTINCT ticker) AS table_tickers,
               count(*) FILTER (date > {TODAY}) AS future_dates, count(*) FILTER (close <= 0) AS non_positive_closes,
               (SELECT count(*) FROM (SELECT 1 FROM {bars} GROUP BY ticker, date HAVING count(*) > 1)) AS duplicate_keys
        FROM {bars})"""


def _audit_sql(table_name: str, bars: str, *extra_checks: tuple[str, str, str]) -> str:
    checks = (
        ("table_exists", "error", "0"),
        ("no_future_dates", "error", "future_dates"),
        ("positive_closes", "error", "non_positive_closes"),
        ("unique_keys", "error", "duplicate_keys"),
        *extra_checks,
    )
    checks_sql = " UNION ALL ".join(
        f"SELECT '{check_name}', '{severity}', {count_expr} FROM counts"
        for check_name, severity, count_expr in checks
    )
    return f"""(
        WITH counts AS {table_counts_sql(bars)}, checks (check_name, severity, violations) AS ({checks_sql})
        SELECT '{table_name}' AS table_name, *, violations = 0 AS passed
        FROM (SELECT * FROM checks
              UNION ALL SELECT 'overall', 'error', count(*) FROM checks WHERE severity = 'error' AND violations > 0))"""


_HAS_TICKERS_CHECK = ("has_tickers", "error", "(table_tickers = 0)::BIGINT")
_WARNING_CHECKS = (
    ("has_rows", "warning", "(table_rows = 0)::BIGINT"),
    (
        "ticker_count",
        "warning",
        f"greatest((SELECT count(*) FROM {TICKERS}) - table_tickers, 0)",
    ),
)

INTEGRITY_REPORT = f"""
SELECT * EXCLUDE (severity)
FROM ({_audit_sql("stored_bars", "stored_bars", _HAS_TICKERS_CHECK)}
      UNION ALL {_audit_sql("raw_bars", "raw_bars", _HAS_TICKERS_CHECK)}
      UNION ALL {_audit_sql("empty", _EMPTY_BARS, _HAS_TICKERS_CHECK)})
UNION ALL SELECT 'missing', unnest(['table_exists', 'overall']), 1, false"""

INTEGRITY_REPORT_GUIDE = f"""
SELECT * FROM ({_audit_sql("stored_bars", "stored_bars", *_WARNING_CHECKS)} UNION ALL {_audit_sql("empty", _EMPTY_BARS, *_WARNING_CHECKS)})"""

AUDIT_AFTER_UPSERT = f"""
WITH updated AS ({UPSERT})
SELECT 'before' AS moment, * FROM {table_counts_sql("stored_bars")} UNION ALL SELECT 'after', * FROM {table_counts_sql("updated")}"""

TICKER_COUNT_WARNING = f"""
SELECT * EXCLUDE (table_name) FROM {_audit_sql("stored_bars", "stored_bars", *_WARNING_CHECKS)} WHERE severity = 'warning'"""

FUTURE_DATES = f"SELECT * FROM stored_bars WHERE date > {TODAY}"

NON_POSITIVE_CLOSES = "SELECT * FROM stored_bars WHERE close <= 0"

INTEGRITY_VIOLATIONS = f"""
SELECT ticker, date, 'future_date' AS violation, close, updated_at FROM ({FUTURE_DATES})
UNION ALL SELECT ticker, date, 'non_positive_close', close, updated_at FROM ({NON_POSITIVE_CLOSES})"""

INCONSISTENT_BARS = f"""
SELECT ticker, date, coalesce(high < low, false) AS high_below_low,
       coalesce(open > high, false) OR coalesce(open < low, false) AS open_outside,
       coalesce(close > high, false) OR coalesce(close < low, false) AS close_outside
FROM {STORED_WITHOUT_NAN} WHERE high_below_low OR open_outside OR close_outside"""

DISTINCT_TICKERS = "SELECT DISTINCT ticker FROM stored_bars"

TICKER_SPAN = f"SELECT * FROM {ticker_spans_sql('(SELECT * FROM raw_bars WHERE ticker IS NOT NULL AND date IS NOT NULL)')}"

SESSIONS_IN_SPAN = f"""
SELECT ticker, first_date, last_date, count(DISTINCT date) AS n_sessions
FROM {ticker_spans_sql(f"(SELECT * FROM stored_bars QUALIFY row_number() OVER {BY_DATE_DESC} <= 252)")}
JOIN stored_bars USING (ticker)
WHERE date BETWEEN first_date AND last_date GROUP BY ALL"""

UNIVERSE_COVERAGE = f"""
SELECT ticker, CASE WHEN {IN_UNIVERSE} THEN 'covered' ELSE 'not_requested' END AS coverage,
       n_rows, first_date, last_date
FROM {ticker_spans_sql("stored_bars")}
UNION ALL SELECT ticker, 'no_data', 0, NULL, NULL FROM {TICKERS} ANTI JOIN stored_bars USING (ticker)"""

STALENESS_REPORT = f"""
SELECT ticker, last_date AS latest_date, len({weekdays_between("last_date + 1", "DATE '2024-03-08'")}) AS weekdays_behind,
       {hours_between(close_utc("last_date"))} AS hours_old,
       CASE WHEN last_date IS NULL THEN 'no_data' WHEN hours_old < 24 THEN 'current' WHEN hours_old > 72 THEN 'stale'
            ELSE 'aging' END AS band
FROM {TICKERS} LEFT JOIN {ticker_spans_sql("stored_bars")} USING (ticker)"""

_NORMALIZED_TICKER = """trim(array_to_string(list_transform(
    list_transform(regexp_extract_all(ticker, '(?s).'),
                   lambda c: CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END),
    lambda c: CASE WHEN c BETWEEN 'a' AND 'z' THEN upper(c) ELSE c END), ''), ' ')"""

SYMBOL_VARIANTS = f"""
SELECT ticker, min(listed) AS universe_ticker, n_rows, first_date, last_date
FROM (SELECT *, {_NORMALIZED_TICKER} AS folded FROM {ticker_spans_sql("raw_bars")} WHERE NOT {IN_UNIVERSE})
JOIN (SELECT ticker AS listed, {_NORMALIZED_TICKER} AS folded FROM universe) USING (folded)
GROUP BY ALL"""

RECONCILE_RAW_STORED = f"""
SELECT coalesce(sent.ticker, kept.ticker) AS ticker,
       count(*) FILTER (kept.date IS NULL) AS only_raw, count(*) FILTER (sent.date IS NULL) AS only_stored,
       count(*) FILTER (sent.date = kept.date AND sent.close IS NOT DISTINCT FROM kept.close) AS same_close,
       count(*) FILTER (sent.date = kept.date AND sent.close IS DISTINCT FROM kept.close) AS different_close,
       median(CASE WHEN sent.close > 0 AND kept.close > 0 AND isfinite(sent.close) AND isfinite(kept.close)
                   THEN sent.close / kept.close END) AS median_ratio
FROM {LATEST_DELIVERIES} sent FULL JOIN {STORED_WITHOUT_NAN} kept ON sent.ticker = kept.ticker AND sent.date = kept.date
GROUP BY 1"""
