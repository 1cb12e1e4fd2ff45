"""Data quality checks on each ticker's stored bars: freshness, completeness, price validity and extreme moves.

All tickers and any number of rule sets are evaluated with one shuffle and one sort: every check operates on rows
ordered newest first, the same order used to apply the window's row limit.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.functions.dates import (
    business_day_count,
    hours_between,
    market_close_utc,
    previous_business_day,
    utc_literal,
)
from barwarden.functions.numbers import ieee_divide, simple_return
from barwarden.functions.text import concat_matching_labels
from barwarden.operators.selection import (
    NEWEST_FIRST,
    distinct_tickers,
    filter_to_universe,
    with_recency,
)
from barwarden.profiles import SHIPPED, Completeness, Freshness, Moves, QualityRules

# Failure message for each of the four checks, in reporting order.
ISSUE_LABELS = {
    "fresh": "Data not fresh",
    "complete": "Data incompleteness",
    "valid_prices": "Invalid prices",
    "no_extreme_moves": "Extreme price moves detected",
}
NO_ISSUE_LABEL = "None"
NO_DATA_LABEL = "No data found"

CHECKS = tuple(ISSUE_LABELS)
REPORT_COLUMNS = (
    "ticker",
    "fresh",
    "freshness_hours",
    "completeness",
    "complete",
    "valid_prices",
    "no_extreme_moves",
    "passed",
)


def quality_report(
    bars: DataFrame,
    universe: DataFrame,
    clock: Clock,
    rules: QualityRules = SHIPPED.quality,
) -> DataFrame:
    """Return one row of check results per universe ticker. A ticker without bars fails every check."""
    results = grade(bars, universe, clock, rules)
    if rules.describe_issues:
        return results.select(
            *REPORT_COLUMNS, issue_description().alias("issue_description")
        ).drop("freshness_hours")
    return results.select(*REPORT_COLUMNS)


def grade(
    bars: DataFrame,
    universe: DataFrame,
    clock: Clock,
    rules: QualityRules = SHIPPED.quality,
) -> DataFrame:
    """Return the check results along with ``latest_date``, ``last_invalid_date`` and ``last_extreme_date``."""
    return grade_rule_sets(bars, universe, clock, {"graded": rules}).select(
        "ticker", "graded.*"
    )


def grade_rule_sets(
    bars: DataFrame,
    universe: DataFrame,
    clock: Clock,
    rule_sets: Mapping[str, QualityRules],
) -> DataFrame:
    """Return one row per universe ticker, with a struct of check results and diagnostics named after each rule set."""
    metrics = (
        apply_row_checks(bars, universe, rule_sets)
        .groupBy("ticker")
        .agg(*map(_aggregate_metrics, rule_sets))
    )
    result_cols = [
        _build_check_results(name, rules, clock).alias(name)
        for name, rules in rule_sets.items()
    ]
    return (
        distinct_tickers(universe)
        .join(metrics, "ticker", "left")
        .select("ticker", *result_cols)
    )


def apply_row_checks(
    bars: DataFrame, universe: DataFrame, rule_sets: Mapping[str, QualityRules]
) -> DataFrame:
    """Check the bars in any rule set's window, returning a result struct per rule set that is null outside its window."""
    window_sizes = [rules.window_rows for rules in rule_sets.values()]
    bars = bars.withColumn("close", F.expr("nanvl(close, NULL)"))
    base_close_exprs = [
        f"{_base_close_sql(rules)} AS `{name}`" for name, rules in rule_sets.items()
    ]
    if None in window_sizes:
        with_base = with_recency(filter_to_universe(bars, universe)).selectExpr(
            "*", *base_close_exprs
        )
    else:
        # Apply the universe last, with an inner join that Spark won't push down, so the row limit precedes every shuffle.
        recent_bars = with_recency(bars).where(f"recency <= {max(window_sizes):d}")
        with_base = recent_bars.selectExpr("*", *base_close_exprs).join(
            distinct_tickers(universe), "ticker"
        )
    return with_base.select(
        "ticker",
        *(
            _build_row_checks(F.col(name), rules).alias(name)
            for name, rules in rule_sets.items()
        ),
    )


def freshness(
    bars: DataFrame,
    universe: DataFrame,
    clock: Clock,
    rules: QualityRules = SHIPPED.quality,
) -> DataFrame:
    """Compute only ``latest_date``, ``fresh`` and ``freshness_hours`` per universe ticker, without a window function."""
    latest_dates = bars.groupBy("ticker").agg(F.expr("max(date) AS latest_date"))
    is_fresh, age_hours = _check_freshness(F.col("latest_date"), rules, clock)
    result_cols = {
        "fresh": is_fresh.eqNullSafe(True),
        "freshness_hours": F.bround(age_hours, 1),
    }
    return (
        distinct_tickers(universe)
        .join(latest_dates, "ticker", "left")
        .withColumns(result_cols)
    )


def issue_description() -> Column:
    """Build a text description of the failed checks in a ``grade`` result row."""
    failures = concat_matching_labels(
        {label: F.expr(f"NOT {check}") for check, label in ISSUE_LABELS.items()}, ", "
    )
    return (
        F.when(F.isnull("latest_date"), NO_DATA_LABEL)
        .when(F.col("passed"), NO_ISSUE_LABEL)
        .otherwise(failures)
    )


def is_invalid(rules: QualityRules) -> Column:
    """Flag bars with a non-positive close or, if ``check_volume`` is set, a negative volume. Nulls count as invalid."""
    valid_sql = "close > 0 AND volume >= 0" if rules.check_volume else "close > 0"
    return F.expr(f"({valid_sql}) IS NOT TRUE")


def weekday_completeness(
    n_rows: Column, first_date: Column, last_date: Column
) -> Column:
    """Return the ratio of rows to weekdays in the date range. Holidays lower it; weekend rows can raise it above 1."""
    return n_rows / F.greatest(business_day_count(first_date, last_date), F.lit(1))


def _in_window_sql(rules: QualityRules) -> str:
    return "true" if rules.window_rows is None else f"recency <= {rules.window_rows:d}"


def _base_close_sql(rules: QualityRules) -> str:
    # Skipping null closes is equivalent to filling them first: a filled close has a zero return, which is never extreme.
    sql_by_mode = {
        Moves.FROM_OLDER: f"lead(IF({_in_window_sql(rules)}, close, NULL)) IGNORE NULLS",
        Moves.FROM_NEWER: "lag(close) IGNORE NULLS",
        Moves.FROM_NEXT_ROW: "lag(close)",
    }
    return f"{sql_by_mode[rules.moves]} OVER ({NEWEST_FIRST})"


def _build_row_checks(base_close: Column, rules: QualityRules) -> Column:
    close = F.col("close")
    if rules.moves == Moves.FROM_NEXT_ROW:
        abs_return = F.abs(ieee_divide(close - base_close, base_close))
        is_extreme = abs_return > rules.move_threshold
    else:
        abs_return = F.abs(simple_return(close, base_close))
        is_extreme = abs_return >= rules.move_threshold
    counted_sql = "true"
    if rules.completeness == Completeness.TRAILING:
        latest_date = f"first(date) OVER ({NEWEST_FIRST} ROWS UNBOUNDED PRECEDING)"
        counted_sql = f"datediff({latest_date}, date) <= {rules.trailing_days:d}"
    row_checks = F.struct(
        "date",
        F.expr(f"{counted_sql} AS counted"),
        is_invalid(rules).alias("invalid"),
        abs_return.alias("move"),
        is_extreme.alias("extreme"),
    )
    return F.when(F.expr(_in_window_sql(rules)), row_checks)


def _aggregate_metrics(name: str) -> Column:
    struct_col = f"`{name}`"
    return F.expr(f"""struct(
        count_if({struct_col}.counted) AS n_counted,
        min({struct_col}.date) AS first_date,
        max({struct_col}.date) AS latest_date,
        max(IF({struct_col}.invalid, {struct_col}.date, NULL)) AS last_invalid_date,
        max(IF({struct_col}.extreme, {struct_col}.date, NULL)) AS last_extreme_date
    ) AS {struct_col}""")


def _build_check_results(name: str, rules: QualityRules, clock: Clock) -> Column:
    metrics = F.col(name)
    latest_date = metrics["latest_date"]
    has_bars = latest_date.isNotNull()
    is_fresh, age_hours = _check_freshness(latest_date, rules, clock)
    is_complete, completeness = _check_completeness(metrics, rules)
    flags = {
        "fresh": has_bars & is_fresh,
        "complete": has_bars & is_complete,
        "valid_prices": has_bars & F.expr(f"`{name}`.last_invalid_date IS NULL"),
        "no_extreme_moves": has_bars & F.expr(f"`{name}`.last_extreme_date IS NULL"),
    }
    return F.struct(
        *(flag.alias(check) for check, flag in flags.items()),
        (
            flags["fresh"]
            & flags["complete"]
            & flags["valid_prices"]
            & flags["no_extreme_moves"]
        ).alias("passed"),
        F.bround(age_hours, 1).alias("freshness_hours"),
        F.when(has_bars, completeness).otherwise(0.0).alias("completeness"),
        *(
            F.expr(f"`{name}`.{field} AS {field}")
            for field in ("latest_date", "last_invalid_date", "last_extreme_date")
        ),
    )


def _check_freshness(
    latest_date: Column, rules: QualityRules, clock: Clock
) -> tuple[Column, Column]:
    """Return whether the latest bar is fresh, and its age in hours."""
    now = utc_literal(clock.now)
    if rules.freshness == Freshness.MAX_AGE:
        age_hours = hours_between(latest_date.cast("timestamp_ntz"), now)
        return age_hours < rules.max_age_hours, age_hours
    age_hours = hours_between(market_close_utc(latest_date, rules.market_close), now)
    if rules.freshness == Freshness.CALENDAR_DAY:
        return latest_date >= clock.as_of - timedelta(1), age_hours
    return latest_date >= previous_business_day(F.lit(clock.as_of)), age_hours


def _check_completeness(metrics: Column, rules: QualityRules) -> tuple[Column, Column]:
    """Return whether the window is complete, based on the unrounded ratio, and the ratio to report."""
    if rules.completeness == Completeness.WEEKDAYS:
        ratio = weekday_completeness(
            metrics["n_counted"], metrics["first_date"], metrics["latest_date"]
        )
        return ratio > rules.completeness_target, F.bround(ratio, 4)
    ratio = (
        metrics["n_counted"] / rules.trailing_days
        if rules.completeness == Completeness.TRAILING
        else F.lit(1.0)
    )
    return ratio >= rules.completeness_target, ratio
