"""DuckDB SQL equivalents of the queries in ``queries.jobs``."""

from barwarden.queries.calendars_sql import REFETCH_PLAN
from barwarden.queries.common_sql import (
    BY_DATE_DESC,
    IN_HISTORY,
    IN_LOOKBACK,
    IN_UNIVERSE,
    LATEST_DELIVERIES,
    NOW,
    PRICES,
    TODAY,
    clean_bars_sql,
    clean_bars_guide_sql,
    for_each_column,
    forward_fill_sql,
    nan_to_null,
    deduplicate_sql,
    upsert_sql,
    truncate_to_bigint,
)
from barwarden.queries.extraction_sql import (
    FETCH_STATUS,
    LANDED_BARS,
    PERSISTENT_ATTEMPTS,
    SHIPPED_ATTEMPTS,
    fetched_bars_sql,
)
from barwarden.queries.integrity_sql import table_counts_sql
from barwarden.queries.quality_sql import (
    GUIDE_REPORT_COLUMNS,
    REPORT_COLUMNS,
    guide_grades_sql,
    notebook_grades_sql,
    shipped_grades_sql,
)


def _clean_fetched_bars_sql(attempts_sql: str) -> str:
    return clean_bars_sql(
        f"(SELECT * FROM {fetched_bars_sql(attempts_sql)} QUALIFY bar_no = min(bar_no) OVER (PARTITION BY ticker, date))"
    )


_DEDUPLICATED_BARS = deduplicate_sql(f"{IN_UNIVERSE} AND {IN_HISTORY}")
_LOADED_BARS = upsert_sql(clean_bars_sql(_DEDUPLICATED_BARS))
_LOOKBACK_BARS = clean_bars_guide_sql(
    deduplicate_sql(f"{IN_UNIVERSE} AND {IN_LOOKBACK}")
)

DAILY_LOAD = f"SELECT * FROM {_LOADED_BARS}"

DAILY_RUN = f"SELECT {REPORT_COLUMNS} FROM {shipped_grades_sql(_LOADED_BARS)}"

UPSERT_EXTENDED = f"SELECT * FROM {upsert_sql(_LOOKBACK_BARS)}"

DAILY_RUN_GUIDE = (
    f"SELECT {GUIDE_REPORT_COLUMNS} FROM {guide_grades_sql(upsert_sql(_LOOKBACK_BARS))}"
)

PROVIDER_RUN = f"""
WITH loaded AS {_clean_fetched_bars_sql(SHIPPED_ATTEMPTS)}, bar_table AS {upsert_sql("(SELECT * FROM loaded)")}
SELECT ticker, status, (SELECT count(*) FROM loaded WHERE loaded.ticker = grades.ticker) AS rows_loaded,
       (SELECT count(*) FROM bar_table WHERE bar_table.ticker = grades.ticker) AS rows_stored, latest_date, passed
FROM {shipped_grades_sql("bar_table")} grades JOIN ({FETCH_STATUS}) USING (ticker)"""

DAILY_RUN_NOTEBOOK = f"""
SELECT ticker, ticker IN (SELECT ticker FROM {PERSISTENT_ATTEMPTS} WHERE outcome = 'ok') AS fetched, * EXCLUDE (ticker)
FROM (SELECT {REPORT_COLUMNS} FROM {notebook_grades_sql(upsert_sql(_clean_fetched_bars_sql(PERSISTENT_ATTEMPTS)))})"""

BOOTSTRAP_OR_CHECK = " UNION ALL ".join(
    f"""(
    WITH bar_table AS {bars_sql}
    SELECT '{state}' AS start_state, ticker, '{action}' AS action, coalesce(n_rows, 0) AS rows_stored,
           issue_description,
           (SELECT future_dates + non_positive_closes + duplicate_keys = 0
            FROM {table_counts_sql("bar_table")}) AS audit_passed
    FROM {guide_grades_sql("bar_table")} WHERE {condition})"""
    for state, action, bars_sql, condition in (
        ("empty", "loaded", _LOOKBACK_BARS, "true"),
        ("filled", "loaded", _LOOKBACK_BARS, "NOT EXISTS (SELECT 1 FROM stored_bars)"),
        (
            "filled",
            "checked",
            "(SELECT * FROM stored_bars)",
            "EXISTS (SELECT 1 FROM stored_bars)",
        ),
    )
)

RUN_AND_VERIFY = f"""
WITH bar_table AS {_LOADED_BARS}
SELECT *, table_rows > 0 AND future_dates + non_positive_closes + duplicate_keys = 0 AS ready
FROM (SELECT count(*) AS tickers_graded, count(*) FILTER (passed) AS tickers_passed FROM {shipped_grades_sql("bar_table")}),
     {table_counts_sql("bar_table")}"""

SCHEDULED_RUNS = f"""
WITH received AS (
    SELECT delivery_id, ticker, date,
           coalesce({IN_UNIVERSE} AND date >= DATE '2020-01-01' AND date < as_of, false) AS wanted
    FROM raw_bars JOIN deliveries USING (delivery_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date, delivery_id) = 1 AS kept,
           delivery_id = min(delivery_id) OVER (PARTITION BY ticker, date, wanted) AS earliest
    FROM received),
runs AS (
    SELECT delivery_id, as_of, count(wanted) AS rows_received, count(*) FILTER (NOT wanted) AS rows_skipped,
           count(*) FILTER (wanted AND NOT kept) AS dupes_removed,
           count(*) FILTER (wanted AND kept AND earliest) AS rows_inserted,
           count(*) FILTER (wanted AND kept AND NOT earliest) AS rows_replaced
    FROM deliveries LEFT JOIN ranked USING (delivery_id) GROUP BY delivery_id, as_of)
SELECT *, (sum(rows_inserted) OVER (ORDER BY delivery_id))::BIGINT AS table_rows FROM runs"""

_FIRST_LINES = f"""(
    SELECT * FROM {LANDED_BARS} WHERE {IN_UNIVERSE} AND {IN_HISTORY}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, date))"""

LOADED_PER_FILE = f"""(
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, file_name DESC) = 1 AS is_current
    FROM {clean_bars_sql(_FIRST_LINES, "(PARTITION BY file_name ORDER BY date)", ", file_name, landed_at")})"""

DROP_FOLDER_LOAD = f"SELECT * EXCLUDE (file_name, landed_at, is_current) FROM {LOADED_PER_FILE} WHERE is_current"

BACKFILL_GAPS = f"""
SELECT gap.*, count(sent.date) AS n_recovered
FROM ({REFETCH_PLAN}) gap
LEFT JOIN (SELECT * FROM {deduplicate_sql()}
           WHERE close IS NOT NULL AND isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM holidays)) sent
  ON sent.ticker = gap.ticker AND sent.date >= start_date AND sent.date < end_date
GROUP BY ALL"""

ADJUSTED_RUN = f"""
WITH own AS (
    SELECT *, CASE WHEN close > 0 AND adj_close > 0 AND isfinite(close) AND isfinite(adj_close)
                   THEN adj_close / close END AS own
    FROM {_DEDUPLICATED_BARS}),
borrowed AS (SELECT *, coalesce({forward_fill_sql("own")}, {forward_fill_sql("own", BY_DATE_DESC)}, 1) AS factor FROM own),
adjusted AS (
    SELECT * REPLACE ({for_each_column(nan_to_null("@ * factor"), "open, high, low")},
                      CASE WHEN own IS NULL THEN {nan_to_null("close * factor")} ELSE adj_close END AS close)
    FROM borrowed),
bar_table AS {clean_bars_sql("adjusted")}
SELECT bar_table.*, passed FROM bar_table JOIN {shipped_grades_sql("bar_table")} USING (ticker)"""

INTERVAL_LOAD = " UNION ALL ".join(
    f"""(
    WITH periods AS (
        SELECT ticker, date_trunc('{unit}', day)::DATE AS date, arg_min(open, day) AS open, max(high) AS high,
               min(low) AS low, arg_max(close, day) AS close, sum({truncate_to_bigint("volume")}) AS volume,
               sum(dividend) AS dividend
        FROM (SELECT * EXCLUDE (date), date AS day FROM {_DEDUPLICATED_BARS}) GROUP BY ALL)
    SELECT '{interval}' AS bar_interval, * FROM {clean_bars_sql("periods")})"""
    for interval, unit in (("1wk", "week"), ("1mo", "month"))
)

_REBASED_PRICE = "CASE WHEN factor IS NULL THEN kept.@ WHEN comparable.@ IS NULL THEN kept.@ * factor ELSE comparable.@ END"

REBASE_HISTORIES = f"""
WITH comparable AS (
    SELECT sent.*, sent.close / kept.close AS ratio
    FROM {LATEST_DELIVERIES} sent JOIN stored_bars kept USING (ticker, date)
    WHERE sent.close > 0 AND kept.close > 0 AND isfinite(sent.close) AND isfinite(kept.close)),
restated AS (
    SELECT ticker, median(ratio) AS factor FROM comparable GROUP BY ticker
    HAVING count(*) >= 5 AND abs(factor - 1) > 0.001)
SELECT ticker, date, {for_each_column(_REBASED_PRICE, PRICES)}, kept.volume, kept.dividend,
       CASE WHEN factor IS NULL THEN updated_at ELSE {NOW} END AS updated_at, factor
FROM stored_bars kept LEFT JOIN restated USING (ticker) LEFT JOIN comparable USING (ticker, date)"""

_UNFILLED = f"""
    ticker, date, {PRICES}, coalesce({truncate_to_bigint("volume")}, 0) AS volume, coalesce(dividend, 0) AS dividend,
    {NOW} AS updated_at"""
_HAS_USABLE_CLOSE = "close > 0 AND isfinite(close)"

REPAIR_TABLE = f"""
WITH offending AS (SELECT * FROM stored_bars WHERE date > {TODAY} OR close <= 0)
SELECT 'quarantine' AS place, * FROM offending
UNION ALL SELECT 'table', * FROM stored_bars ANTI JOIN offending USING (ticker, date)
UNION ALL SELECT 'table', {_UNFILLED}
FROM {deduplicate_sql(f"{_HAS_USABLE_CLOSE} AND date <= {TODAY}", "delivery_id DESC, ingest_seq")}
SEMI JOIN offending USING (ticker, date)"""

CONSOLIDATE_SOURCES = f"""
WITH offers AS (
    SELECT 1 AS precedence, 'feed' AS source, {_UNFILLED} FROM {_DEDUPLICATED_BARS}
    UNION ALL (SELECT 2, 'provider', {_UNFILLED} FROM {fetched_bars_sql(SHIPPED_ATTEMPTS)}
               QUALIFY bar_no = min(bar_no) OVER (PARTITION BY ticker, date))
    UNION ALL (SELECT 3, 'files', {_UNFILLED} FROM {LANDED_BARS} WHERE {IN_UNIVERSE} AND {IN_HISTORY}
               QUALIFY row_number() OVER (PARTITION BY ticker, date
                                          ORDER BY landed_at DESC, file_name DESC, line_no) = 1)),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, date) AS n_offers,
           count(*) OVER (PARTITION BY ticker, date, close) AS n_agreeing
    FROM offers WHERE {_HAS_USABLE_CLOSE})
SELECT ticker, date, {PRICES}, volume, dividend, updated_at, source, n_offers, n_agreeing
FROM counted QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY n_agreeing DESC, precedence) = 1"""
