"""DuckDB SQL equivalents of the queries in ``queries.tables``."""

from barwarden.queries.common_sql import (
    IN_HISTORY,
    PRICES,
    STORED_WITHOUT_NAN,
    STORED_VALUES,
    for_each_column,
    parse_number,
    upsert_sql,
    truncate_to_bigint,
)

_TYPED = f"""(
    SELECT update_id, ticker, bar_time::DATE AS date, {for_each_column(parse_number("@"), PRICES)},
           coalesce({truncate_to_bigint(parse_number("volume"))}, 0) AS volume, {parse_number("dividend")} AS dividend,
           date_trunc('second', updated_at) AS updated_at
    FROM bar_updates)"""
_KEYED = f"(SELECT * FROM {_TYPED} WHERE ticker IS NOT NULL AND date IS NOT NULL)"
_LATEST_UPDATES = f"(SELECT * FROM {_KEYED} QUALIFY update_id = max(update_id) OVER (PARTITION BY ticker, date))"
_VALUE_NAMES = STORED_VALUES.split(", ")
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN sent.{name} IS DISTINCT FROM kept.{name} THEN '{name}' END"
    for name in _VALUE_NAMES
)

STORED_BARS = "SELECT * FROM stored_bars"

SCAN_TABLE = f"SELECT ticker, date, close, volume FROM stored_bars WHERE {IN_HISTORY}"

COERCE_NUMERIC = f"SELECT update_id, {STORED_VALUES} FROM {_TYPED}"

STORAGE_PROJECTION = f"SELECT * EXCLUDE (update_id) FROM {_KEYED}"

UPSERT = f"SELECT * FROM {upsert_sql(f'(SELECT * EXCLUDE (update_id) FROM {_LATEST_UPDATES})')}"

UPSERT_CHANGE_SET = f"""
SELECT ticker, date, update_id,
       CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action,
       CASE WHEN NOT is_new AND changed != '' THEN changed END AS changed_columns, old_close, new_close
FROM (SELECT ticker, date, update_id, kept.ticker IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMNS}) AS changed,
             kept.close AS old_close, sent.close AS new_close
      FROM {_LATEST_UPDATES} sent LEFT JOIN {STORED_WITHOUT_NAN} kept USING (ticker, date))"""

COERCION_REPORT = f"""
SELECT column_name, cell_text, count(*) AS n_cells, count(DISTINCT ticker) AS n_tickers,
       min(update_id) AS first_update_id
FROM (SELECT update_id, ticker, unnest({_VALUE_NAMES}) AS column_name, unnest([{STORED_VALUES}]) AS cell_text
      FROM bar_updates)
WHERE cell_text IS NOT NULL AND {parse_number("cell_text")} IS NULL
GROUP BY column_name, cell_text"""
