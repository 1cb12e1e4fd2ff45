"""Shared DuckDB SQL fragments, written for readability rather than performance."""

TODAY = "DATE '2024-03-11'"
NOW = "TIMESTAMP '2024-03-11 20:30:00'"
TICKERS = "(SELECT DISTINCT ticker FROM universe)"
IN_UNIVERSE = "ticker IN (SELECT ticker FROM universe)"
IN_HISTORY = f"date >= DATE '2020-01-01' AND date < {TODAY}"
IN_LOOKBACK = f"date >= DATE '2019-03-13' AND date < {TODAY}"
BY_DATE = "(PARTITION BY ticker ORDER BY date)"
BY_DATE_DESC = "(PARTITION BY ticker ORDER BY date DESC)"

PRICES = "open, high, low, close"
STORED_VALUES = f"{PRICES}, volume, dividend"
RAW_VALUES = f"{PRICES}, adj_close, volume, dividend, stock_splits"


def for_each_column(template: str, columns: str) -> str:
    """Expand ``template`` for each column, replacing ``@`` with the column name and aliasing the result to it."""
    return ", ".join(
        f"{template.replace('@', name)} AS {name}" for name in columns.split(", ")
    )


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def forward_fill_sql(expr: str, window: str = BY_DATE) -> str:
    """Build an expression that forward-fills nulls with the last non-null value in ``window``."""
    return f"last_value({expr} IGNORE NULLS) OVER {window}"


def truncate_to_bigint(expr: str) -> str:
    """Build an expression that truncates a double to BIGINT, yielding null if the cast fails."""
    return f"TRY_CAST(trunc({expr}) AS BIGINT)"


def parse_number(expr: str) -> str:
    """Build an expression that parses a string as a finite decimal number, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division that yields infinity with the numerator's sign for a zero denominator, or null if undefined."""
    return nan_to_null(
        f"CASE WHEN {denominator} = 0 THEN ({numerator}) * 'inf'::DOUBLE ELSE ({numerator}) / {denominator} END"
    )


def weekdays_between(start_date: str, end_date: str) -> str:
    """Build an expression that lists the weekdays between two dates, inclusive."""
    days = f"list_transform(range(({end_date}) - ({start_date}) + 1), lambda step: {start_date} + step::INTEGER)"
    return f"list_filter({days}, lambda listed: isodow(listed) <= 5)"


def close_utc(date_expr: str) -> str:
    """Build an expression for the market close (16:00 New York time) on a date, in UTC."""
    return f"timezone('UTC', timezone('America/New_York', {date_expr} + TIME '16:00'))"


def hours_between(start: str, end: str = NOW) -> str:
    """Build an expression for the hours elapsed from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def deduplicate_sql(
    where: str = "true", order: str = "ingest_seq", key: str = "ticker, date"
) -> str:
    """Build a subquery that keeps the first raw bar per ``key`` by ``order`` and replaces NaN with null."""
    return f"""(
        SELECT * REPLACE ({for_each_column(nan_to_null("@"), RAW_VALUES)}), count(*) OVER (PARTITION BY {key}) AS copies
        FROM raw_bars
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


FIRST_ARRIVALS = deduplicate_sql()
LATEST_DELIVERIES = deduplicate_sql(order="delivery_id DESC, ingest_seq")
STORED_WITHOUT_NAN = f"(SELECT * REPLACE ({for_each_column(nan_to_null('@'), f'{PRICES}, dividend')}) FROM stored_bars)"


def clean_bars_sql(
    deduped_bars: str, window: str = BY_DATE, extra_columns: str = ""
) -> str:
    """Build a subquery that cleans deduplicated bars for storage using the default rules."""
    return f"""(
        SELECT ticker, date, {for_each_column(forward_fill_sql("@", window), PRICES)}, coalesce({truncate_to_bigint("volume")}, 0) AS volume,
               coalesce(dividend, 0) AS dividend, {NOW} AS updated_at {extra_columns}
        FROM {deduped_bars})"""


def forward_backward_fill_sql(deduped_bars: str) -> str:
    """Build a subquery that forward-fills, then backward-fills, the prices and volumes of deduplicated bars."""
    fill_template = (
        f"coalesce({forward_fill_sql('@')}, {forward_fill_sql('@', BY_DATE_DESC)})"
    )
    return f"""(
        SELECT ticker, date, {for_each_column(fill_template, f"{PRICES}, adj_close, volume")}, dividend, stock_splits FROM {deduped_bars})"""


def clean_bars_guide_sql(deduped_bars: str) -> str:
    """Build a subquery that cleans deduplicated bars for storage using the guide profile."""
    return f"""(
        SELECT * REPLACE ({truncate_to_bigint("volume")} AS volume), {NOW} AS updated_at
        FROM {forward_backward_fill_sql(deduped_bars)} WHERE close IS NOT NULL)"""


def upsert_sql(updates: str) -> str:
    """Build a subquery that returns the stored bars after upserting ``updates``."""
    return f"""(
        WITH batch AS {updates}
        SELECT * FROM batch UNION ALL BY NAME SELECT * FROM stored_bars ANTI JOIN batch USING (ticker, date))"""
