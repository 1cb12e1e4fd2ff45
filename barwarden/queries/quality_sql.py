"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from barwarden.queries.common_sql import (
    BY_DATE,
    BY_DATE_DESC,
    FIRST_ARRIVALS,
    IN_UNIVERSE,
    NOW,
    STORED_WITHOUT_NAN,
    TICKERS,
    clean_bars_sql,
    close_utc,
    forward_fill_sql,
    hours_between,
    nan_to_null,
    safe_divide,
    weekdays_between,
)

CHECKS = "fresh, complete, valid_prices, no_extreme_moves"
REPORT_COLUMNS = "ticker, fresh, freshness_hours, completeness, complete, valid_prices, no_extreme_moves, passed"
GUIDE_REPORT_COLUMNS = "ticker, fresh, completeness, complete, valid_prices, no_extreme_moves, passed, issue_description"

# Round n_rows / n_weekdays half to even at four decimals, using integer arithmetic to detect ties exactly.
_WEEKDAY_RATIO = """(n_rows * 10000 // n_weekdays
    + (2 * (n_rows * 10000 % n_weekdays) + n_rows * 10000 // n_weekdays % 2 > n_weekdays)::INTEGER) / 1e4"""


def _window_moves_sql(bars_sql: str, window_spec: str = BY_DATE) -> str:
    return f"""(
        SELECT *, abs({safe_divide("carried", f"lag(carried) OVER {window_spec}")} - 1) AS move
        FROM (SELECT *, {forward_fill_sql("close", window_spec)} AS carried
              FROM (SELECT ticker, date, {nan_to_null("close")} AS close, volume FROM {bars_sql}
                    QUALIFY row_number() OVER {BY_DATE_DESC} <= 252)))"""


def _grades_sql(
    bars_sql: str,
    *,
    valid: str,
    extreme: str,
    fresh: str,
    age: str,
    completeness: str,
    complete: str,
) -> str:
    return f"""(
        WITH measures AS (
            SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS latest_date, list(date) AS dates,
                   max(date) FILTER (NOT coalesce({valid}, false)) AS last_invalid_date,
                   max(date) FILTER ({extreme}) AS last_extreme_date
            FROM {bars_sql} GROUP BY ticker),
        flags AS (
            SELECT *, coalesce({fresh}, false) AS fresh, round({age}, 1) AS freshness_hours,
                   CASE WHEN n_rows > 0 THEN {completeness} ELSE 0 END::DOUBLE AS completeness,
                   n_rows IS NOT NULL AND {complete} AS complete,
                   n_rows IS NOT NULL AND last_invalid_date IS NULL AS valid_prices,
                   n_rows IS NOT NULL AND last_extreme_date IS NULL AS no_extreme_moves
            FROM {TICKERS} LEFT JOIN (
                SELECT *, greatest(len({weekdays_between("first_date", "latest_date")}), 1) AS n_weekdays,
                       len(list_filter(dates, lambda stored: stored >= latest_date - 30)) AS n_trailing
                FROM measures) USING (ticker))
        SELECT *, fresh AND complete AND valid_prices AND no_extreme_moves AS passed,
               CASE WHEN n_rows IS NULL THEN 'No data found' ELSE coalesce(nullif(concat_ws(', ',
                   CASE WHEN NOT fresh THEN 'Data not fresh' END,
                   CASE WHEN NOT complete THEN 'Data incompleteness' END,
                   CASE WHEN NOT valid_prices THEN 'Invalid prices' END,
                   CASE WHEN NOT no_extreme_moves THEN 'Extreme price moves detected' END), ''), 'None')
               END AS issue_description
        FROM flags)"""


def shipped_grades_sql(
    bars_sql: str,
    freshness_cutoff: str = "2024-03-08",
    now: str = NOW,
    by_weekdays: bool = False,
) -> str:
    """Build SQL for per-ticker quality results and supporting metrics using the default rules."""
    return _grades_sql(
        _window_moves_sql(bars_sql),
        valid="close > 0 AND volume >= 0",
        extreme="move >= 0.5",
        fresh=f"latest_date >= DATE '{freshness_cutoff}'",
        age=hours_between(close_utc("latest_date"), now),
        completeness=_WEEKDAY_RATIO if by_weekdays else "1",
        complete="n_rows / n_weekdays > 0.98" if by_weekdays else "true",
    )


def notebook_grades_sql(bars_sql: str) -> str:
    """Build SQL for per-ticker quality results using the notebook profile."""
    age_hours = hours_between("latest_date::TIMESTAMP")
    return _grades_sql(
        _window_moves_sql(bars_sql, BY_DATE_DESC),
        valid="close > 0",
        extreme="move >= 0.5",
        fresh=f"{age_hours} < 24",
        age=age_hours,
        completeness=_WEEKDAY_RATIO,
        complete="n_rows / n_weekdays > 0.98",
    )


def guide_grades_sql(bars_sql: str) -> str:
    """Build SQL for per-ticker quality results using the guide profile."""
    closes_sql = (
        f"(SELECT ticker, date, {nan_to_null('close')} AS close FROM {bars_sql})"
    )
    return _grades_sql(
        f"(SELECT *, lead(close) OVER {BY_DATE} AS newer FROM {closes_sql})",
        valid="close > 0",
        extreme=f"abs({safe_divide('close - newer', 'newer')}) > 0.15",
        fresh="latest_date >= DATE '2024-03-10'",
        age="NULL::DOUBLE",
        completeness="n_trailing / 30",
        complete="n_trailing / 30 >= 0.98",
    )


_SHIPPED_GRADES = shipped_grades_sql("stored_bars")
_NOTEBOOK_GRADES = notebook_grades_sql("stored_bars")
_GUIDE_GRADES = guide_grades_sql("stored_bars")

QUALITY_REPORT = f"SELECT {REPORT_COLUMNS} FROM {_SHIPPED_GRADES}"
QUALITY_REPORT_NOTEBOOK = f"SELECT {REPORT_COLUMNS} FROM {_NOTEBOOK_GRADES}"
QUALITY_REPORT_GUIDE = f"SELECT {GUIDE_REPORT_COLUMNS} FROM {_GUIDE_GRADES}"
TRUSTED_TICKERS = f"SELECT {REPORT_COLUMNS} FROM {shipped_grades_sql(clean_bars_sql(FIRST_ARRIVALS), by_weekdays=True)}"

FRESH_BUSINESS_DAY = f"SELECT ticker, latest_date, fresh FROM {_SHIPPED_GRADES}"
FRESHNESS_HOURS = f"SELECT ticker, latest_date, freshness_hours FROM {_SHIPPED_GRADES}"
FRESH_MAX_AGE = f"SELECT ticker, freshness_hours, fresh FROM {_NOTEBOOK_GRADES}"
FRESH_CALENDAR_DAY = f"SELECT ticker, latest_date, fresh FROM {_GUIDE_GRADES}"
COMPLETENESS_OBSERVED = f"SELECT ticker, completeness, complete FROM {_SHIPPED_GRADES}"
COMPLETENESS_WEEKDAY = f"SELECT ticker, completeness, complete FROM {_NOTEBOOK_GRADES}"
COMPLETENESS_TRAILING = f"SELECT ticker, completeness, complete FROM {_GUIDE_GRADES}"
VALID_PRICES = f"SELECT ticker, valid_prices, last_invalid_date FROM {_SHIPPED_GRADES}"
NO_EXTREME_MOVES = (
    f"SELECT ticker, no_extreme_moves, last_extreme_date FROM {_SHIPPED_GRADES}"
)
ISSUE_DESCRIPTION = f"SELECT ticker, issue_description FROM {_SHIPPED_GRADES}"

QUALITY_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{profile}' AS profile, count(*) AS n_tickers, count(*) FILTER (passed) AS n_passed,
           count(*) FILTER (NOT passed) AS n_failed, count(*) FILTER (n_rows IS NULL) AS no_data,
           count(*) FILTER (NOT fresh) AS not_fresh, count(*) FILTER (NOT complete) AS incomplete,
           count(*) FILTER (NOT valid_prices) AS invalid_prices, count(*) FILTER (NOT no_extreme_moves) AS extreme_moves
    FROM {grades_sql}"""
    for profile, grades_sql in (
        ("shipped", _SHIPPED_GRADES),
        ("notebook", _NOTEBOOK_GRADES),
        ("guide", _GUIDE_GRADES),
    )
)

FAILED_TICKERS = f"""
SELECT ticker, {CHECKS}, latest_date, last_invalid_date, last_extreme_date FROM {_SHIPPED_GRADES} WHERE NOT passed"""

QUALITY_MATRIX = f"""
SELECT ticker, fresh::INTEGER AS fresh, complete::INTEGER AS complete, valid_prices::INTEGER AS valid_prices,
       no_extreme_moves::INTEGER AS no_extreme_moves
FROM {_SHIPPED_GRADES}"""

COMPLETENESS_VS_TARGET = f"""
SELECT ticker, coalesce(completeness, 0) AS completeness, 0.98::DOUBLE AS target,
       coalesce(complete, false) AS meets_target
FROM (SELECT DISTINCT unnest(tickers) AS ticker FROM browse_requests) LEFT JOIN {_NOTEBOOK_GRADES} USING (ticker)
WHERE ticker IS NOT NULL"""

MOVE_THRESHOLD_SWEEP = f"""
SELECT threshold_pct, count(move) AS bars_failing, count(DISTINCT ticker) AS tickers_failing
FROM (SELECT unnest(range(5, 101, 5))::INTEGER AS threshold_pct)
LEFT JOIN (SELECT * FROM {_window_moves_sql("stored_bars")} WHERE {IN_UNIVERSE}) ON move >= threshold_pct / 100
GROUP BY threshold_pct"""

PUBLISH_TRUSTED_BARS = f"SELECT * FROM stored_bars WHERE ticker IN (SELECT ticker FROM {_SHIPPED_GRADES} WHERE passed)"

_BY_RUN_AND_DATE = "(PARTITION BY as_of, ticker ORDER BY date)"

QUALITY_HISTORY = f"""
WITH runs AS (SELECT DISTINCT as_of FROM deliveries),
windows AS (
    SELECT * FROM runs JOIN {STORED_WITHOUT_NAN} ON date < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, ticker ORDER BY date DESC) <= 252),
moves AS (
    SELECT *, abs({safe_divide("carried", f"lag(carried) OVER {_BY_RUN_AND_DATE}")} - 1) AS move
    FROM (SELECT *, {forward_fill_sql("close", _BY_RUN_AND_DATE)} AS carried FROM windows)),
measures AS (
    SELECT as_of, ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS latest_date,
           bool_and(coalesce(close > 0 AND volume >= 0, false)) AS all_valid,
           bool_and(coalesce(move < 0.5, true)) AS calm
    FROM moves GROUP BY ALL)
SELECT as_of, ticker, coalesce(latest_date >= list_max({weekdays_between("as_of - 7", "as_of - 1")}), false) AS fresh,
       coalesce(all_valid, false) AS valid_prices, coalesce(calm, false) AS no_extreme_moves,
       fresh AND valid_prices AND no_extreme_moves AS passed,
       coalesce(n_rows / greatest(len({weekdays_between("first_date", "latest_date")}), 1), 0) AS weekday_completeness
FROM (SELECT * FROM runs, {TICKERS}) LEFT JOIN measures USING (as_of, ticker)"""

QUALITY_CHANGES = f"""
WITH history AS (SELECT *, dense_rank() OVER (ORDER BY as_of) AS run_no FROM ({QUALITY_HISTORY}))
SELECT this.ticker, this.as_of, CASE WHEN this.passed THEN 'recovered' ELSE 'failed' END AS transition,
       prior.run_no - (SELECT coalesce(max(run_no), 0) FROM history
                       WHERE ticker = this.ticker AND run_no < this.run_no AND passed = this.passed) AS previous_runs,
       concat_ws(',', CASE WHEN this.fresh != prior.fresh THEN 'fresh' END,
                 CASE WHEN this.valid_prices != prior.valid_prices THEN 'valid_prices' END,
                 CASE WHEN this.no_extreme_moves != prior.no_extreme_moves THEN 'no_extreme_moves' END
       ) AS changed_checks
FROM history this JOIN history prior ON prior.ticker = this.ticker AND prior.run_no = this.run_no - 1
WHERE this.passed != prior.passed"""
