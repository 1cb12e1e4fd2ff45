"""DuckDB SQL equivalents of ``queries.streams``, computing each final result as a batch query over all rows."""

from barwarden.queries.cleaning_sql import returns_sql
from barwarden.queries.common_sql import (
    LATEST_DELIVERIES,
    NOW,
    TODAY,
    clean_bars_sql,
    hours_between,
    deduplicate_sql,
    weekdays_between,
)
from barwarden.queries.extraction_sql import LANDED_BARS
from barwarden.queries.jobs_sql import LOADED_PER_FILE
from barwarden.queries.quality_sql import REPORT_COLUMNS, shipped_grades_sql

_INGESTED = clean_bars_sql(LATEST_DELIVERIES)

STREAM_INGEST = f"SELECT * FROM {_INGESTED}"

STREAM_LATE_CORRECTIONS = f"""
SELECT ticker, date, original.close AS original_close, latest.close AS final_close,
       CASE WHEN original.sent_close IS DISTINCT FROM latest.sent_close THEN 'resent' ELSE 'refilled' END AS cause
FROM {returns_sql(deduplicate_sql(order="delivery_id, ingest_seq"))} original
JOIN {returns_sql(LATEST_DELIVERIES)} latest USING (ticker, date)
WHERE original.close IS DISTINCT FROM latest.close"""

STREAM_MOVE_ALERTS = f"""
SELECT ticker, date, previous_close, close, daily_return
FROM {returns_sql(LATEST_DELIVERIES)} WHERE abs(daily_return) > 0.5"""

STREAM_QUALITY = f"""
SELECT {TODAY} AS as_of, {REPORT_COLUMNS} FROM {shipped_grades_sql(_INGESTED)}
UNION ALL SELECT {TODAY} + 1, {REPORT_COLUMNS} FROM {shipped_grades_sql(_INGESTED, "2024-03-11", f"{NOW} + INTERVAL 1 DAY")}"""

STREAM_DROP_FOLDER = f"""
SELECT file_name, landed_at, coalesce(n_read, 0) AS rows_read, coalesce(n_loaded, 0) AS rows_loaded,
       coalesce(n_current, 0) AS rows_current
FROM drop_files
LEFT JOIN (SELECT file_name, count(*) AS n_read FROM {LANDED_BARS} GROUP BY 1) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_loaded, count(*) FILTER (is_current) AS n_current
           FROM {LOADED_PER_FILE} GROUP BY 1) USING (file_name)"""

STREAM_ARRIVAL_METRICS = f"""
SELECT time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (ticker IS NULL OR date IS NULL) AS null_keys,
       count(*) FILTER (close IS NULL OR isnan(close)) AS missing_closes,
       count(*) FILTER (date < last_business_day) AS old_bars,
       count(*) FILTER (date > received_at::DATE) AS future_bars
FROM (SELECT *, list_max({weekdays_between("received_at::DATE - 7", "received_at::DATE - 1")}) AS last_business_day
      FROM raw_bars)
GROUP BY 1"""

STREAM_FEED_SILENCES = f"""
SELECT *, {hours_between("silent_from", f"coalesce(silent_until, {NOW})")} AS silent_hours
FROM (SELECT ticker, received_at AS silent_from,
             lead(received_at) OVER (PARTITION BY ticker ORDER BY received_at) AS silent_until
      FROM (SELECT DISTINCT ticker, received_at FROM raw_bars WHERE ticker IS NOT NULL))
WHERE silent_hours > 72"""
