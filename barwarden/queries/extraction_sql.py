"""DuckDB SQL equivalents of ``queries.extraction``."""

from barwarden.queries.common_sql import (
    IN_HISTORY,
    IN_LOOKBACK,
    IN_UNIVERSE,
    RAW_VALUES,
    TICKERS,
    for_each_column,
    nan_to_null,
    parse_number,
)


def _normalize_header(header: str) -> str:
    return f"replace(replace(lower({header}), ' ', '_'), '.', '')"


def _attempts_sql(terminal_outcomes: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, CASE WHEN reply_id IS NULL OR error_text IS NOT NULL THEN 'error'
                           WHEN len(bars) > 0 THEN 'ok'
                           WHEN list_has_any(list_transform(headers, lambda levels: levels[1]), ['Open', 'open'])
                           THEN 'empty' ELSE 'malformed' END AS outcome
            FROM (SELECT ticker, unnest([1, 2, 3]) AS attempt FROM {TICKERS})
            LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY reply_id) AS attempt
                       FROM provider_replies) USING (ticker, attempt))
        QUALIFY attempt <= min(CASE WHEN outcome IN ({terminal_outcomes}) THEN attempt ELSE 3 END)
                           OVER (PARTITION BY ticker))"""


SHIPPED_ATTEMPTS = _attempts_sql("'ok', 'empty'")
PERSISTENT_ATTEMPTS = _attempts_sql("'ok'")


def fetched_bars_sql(attempts: str) -> str:
    """Build a subquery that extracts the bars from successful fetch attempts."""
    return f"""(
        SELECT ticker, bar_no, bar.date AS date, {for_each_column(nan_to_null("bar.cells[list_position(names, '@')]"), RAW_VALUES)}
        FROM (SELECT ticker, list_transform(headers, lambda levels: {_normalize_header("levels[1]")}) AS names,
                     unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no
              FROM {attempts} WHERE outcome = 'ok')
        WHERE {IN_HISTORY})"""


FETCH_BARS = f"SELECT * FROM {fetched_bars_sql(SHIPPED_ATTEMPTS)}"

FETCH_RETRY = f"""
SELECT ticker, attempt, outcome, error_text,
       CASE WHEN outcome IN ('error', 'malformed') AND attempt < 3 THEN 5 * attempt ELSE 0 END::DOUBLE AS pause_seconds
FROM {SHIPPED_ATTEMPTS}"""

FETCH_STATUS = f"""
SELECT ticker, CASE WHEN outcome IN ('ok', 'empty') THEN outcome ELSE 'failed' END AS status,
       attempt::BIGINT AS attempts, CASE WHEN outcome = 'ok' THEN len(bars) ELSE 0 END AS n_rows,
       [0, 5, 15][attempt]::BIGINT AS pause_seconds, error_text AS error
FROM {SHIPPED_ATTEMPTS} QUALIFY attempt = max(attempt) OVER (PARTITION BY ticker)"""

FETCH_RETRY_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{profile}' AS profile, ticker, CASE WHEN bool_or(outcome = 'ok') THEN 'ok' ELSE 'failed' END AS status,
           count(*) AS attempts, coalesce(max(len(bars)) FILTER (outcome = 'ok'), 0) AS n_rows,
           ({backoff_expr})::BIGINT AS pause_seconds
    FROM {PERSISTENT_ATTEMPTS} GROUP BY ticker"""
    for profile, backoff_expr in (
        ("notebook", "[0, 5, 15][count(*)]"),
        (
            "guide",
            "sum(CASE outcome WHEN 'ok' THEN 0 WHEN 'error' THEN [1, 2, 4][attempt] ELSE 1 END)",
        ),
    )
)

READ_BARS = f"SELECT ticker, ingest_seq, date, {RAW_VALUES} FROM raw_bars WHERE {IN_UNIVERSE} AND {IN_HISTORY}"

LOOKBACK_RANGE = f"SELECT * FROM raw_bars WHERE {IN_LOOKBACK}"

UNION_BATCHES = f"""
SELECT origin, ingest_seq, ticker, date, {RAW_VALUES}, updated_at
FROM (SELECT 'raw_bars' AS origin, * FROM raw_bars
      UNION ALL BY NAME SELECT 'stored_bars' AS origin, * FROM stored_bars)"""

_FILES = f"""(
    SELECT *, CASE WHEN NOT is_csv AND NOT ends_with(file_name, '.jsonl') THEN 'unknown_format'
                   WHEN body IS NULL OR body = '' THEN 'empty_file'
                   WHEN is_csv AND list_unique(header_names) < len(header_names) THEN 'name_collision'
                   WHEN is_csv AND NOT list_contains(header_names, 'date') THEN 'no_date_column' END AS file_reason
    FROM (SELECT *, ends_with(file_name, '.csv') AS is_csv, string_split(texts[1], ',') AS header_cells,
                 list_transform(header_cells, lambda cell: {_normalize_header("cell")}) AS header_names
          FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '^\\x{{FEFF}}', ''), '\\r?\\n') AS texts
                FROM drop_files)))"""

# DuckDB's parser accepts NaN, infinities and trailing commas, which are invalid JSON, so reject them explicitly.
_IS_JSON_OBJECT = r"""json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')"""

_LINES = f"""(
    WITH numbered AS (
        SELECT file_name, landed_at, is_csv, header_names, unnest(texts) AS line_text,
               generate_subscripts(texts, 1) AS line_no
        FROM {_FILES} WHERE file_reason IS NULL),
    split AS (
        SELECT *, CASE WHEN is_csv THEN header_names
                       ELSE list_transform(json_keys(document), lambda field: {_normalize_header("field")}) END AS names,
               CASE WHEN is_csv THEN string_split(line_text, ',') ELSE json_extract_string(document, '$.*') END AS cells
        FROM (SELECT *, CASE WHEN NOT is_csv AND {_IS_JSON_OBJECT} THEN line_text END AS document FROM numbered)
        WHERE line_text != '' AND NOT (is_csv AND line_no = 1)),
    dated AS (
        SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '0001'
                       THEN TRY_CAST(date_text[1:10] AS DATE) END AS date
        FROM (SELECT *, cells[list_position(names, 'date')] AS date_text FROM split))
    SELECT *, CASE WHEN names IS NULL THEN 'bad_json'
                   WHEN list_unique(names) < len(names) THEN 'name_collision'
                   WHEN len(cells) != len(names) THEN 'cell_count'
                   WHEN date IS NULL THEN 'bad_date' END AS reason
    FROM dated)"""

LANDED_BARS = f"""(
    SELECT file_name, line_no, split_part(file_name, '_', 1) AS ticker, date,
           {for_each_column(parse_number("cells[list_position(names, '@')]"), RAW_VALUES)}, landed_at, is_csv
    FROM {_LINES} WHERE reason IS NULL)"""

READ_CSV_DROPS = f"SELECT * EXCLUDE (landed_at, is_csv) FROM {LANDED_BARS} WHERE is_csv"

READ_JSON_DROPS = (
    f"SELECT * EXCLUDE (landed_at, is_csv) FROM {LANDED_BARS} WHERE NOT is_csv"
)

TAG_TICKER_DATE = f"SELECT file_name, line_no, ticker, date FROM {LANDED_BARS}"

DROP_QUARANTINE = f"""
SELECT file_name, line_no, reason, line_text FROM {_LINES} WHERE reason IS NOT NULL
UNION ALL SELECT file_name, 0, file_reason, NULL FROM {_FILES} WHERE file_reason IS NOT NULL"""

NORMALIZE_COLUMNS = f"""
SELECT raw_name, column_name, list_contains({["date", *RAW_VALUES.split(", ")]}, column_name) AS known,
       count(DISTINCT file_name) AS n_files,
       count(DISTINCT file_name) FILTER (len(list_filter(header_names, lambda other: other = column_name)) > 1)
           AS colliding_files
FROM (SELECT file_name, header_names, unnest(header_cells) AS raw_name, unnest(header_names) AS column_name
      FROM {_FILES} WHERE is_csv AND texts[1] != '')
GROUP BY raw_name, column_name"""
