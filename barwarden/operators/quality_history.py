"""Point-in-time quality verdicts for past run dates, and the dates on which they changed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.functions.dates import previous_business_day
from barwarden.functions.numbers import simple_return
from barwarden.functions.text import concat_matching_labels
from barwarden.operators.quality import is_invalid, weekday_completeness
from barwarden.operators.selection import (
    OLDEST_FIRST,
    distinct_tickers,
    filter_to_universe,
)
from barwarden.profiles import SHIPPED, Completeness, Freshness, Moves, QualityRules

_FLAGS = ("fresh", "valid_prices", "no_extreme_moves")
_CUMULATIVE_WINDOW = f"{OLDEST_FIRST} ROWS UNBOUNDED PRECEDING"


def collect_run_dates(deliveries: DataFrame) -> list[date]:
    """Collect the sorted, distinct ``as_of`` dates. The result is bounded by one value per calendar day."""
    return sorted(
        as_of for (as_of,) in deliveries.select("as_of").dropna().distinct().collect()
    )


def compute_verdicts_as_of(
    bars: DataFrame,
    universe: DataFrame,
    dates: Sequence[date],
    rules: QualityRules = SHIPPED.quality,
) -> DataFrame:
    """Compute each universe ticker's verdict as of each date, using its latest bars before that date.

    The bars are scanned once regardless of the number of dates. Each bar gets the verdict for its trailing window,
    which applies to every later run date up to and including the date of the next bar.
    """
    if (rules.freshness, rules.completeness, rules.moves) != (
        Freshness.BUSINESS_DAY,
        Completeness.OBSERVED,
        Moves.FROM_OLDER,
    ):
        raise ValueError(
            "only the default kinds of check can be replayed in one pass; grade date by date for others"
        )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(set(dates)))
    dates_sql = f"CAST(array({date_literals}) AS ARRAY<DATE>)"
    as_of_verdicts = (
        _compute_rolling_verdicts(
            filter_to_universe(bars, universe).where(f"date < array_max({dates_sql})"),
            rules,
        )
        .where(f"(next_date < array_min({dates_sql})) IS NOT TRUE")
        .selectExpr(
            "*",
            f"explode(filter({dates_sql}, day -> day > date AND (day > next_date) IS NOT TRUE)) AS as_of",
        )
        .withColumn("fresh", F.col("date") >= previous_business_day("as_of"))
    )
    return (
        distinct_tickers(universe)
        .selectExpr(f"explode({dates_sql}) AS as_of", "ticker")
        .join(as_of_verdicts, ["as_of", "ticker"], "left")
        .fillna({**dict.fromkeys(_FLAGS, False), "weekday_completeness": 0.0})
        .selectExpr(
            "as_of",
            "ticker",
            *_FLAGS,
            f"{' AND '.join(_FLAGS)} AS passed",
            "weekday_completeness",
        )
    )


def _compute_rolling_verdicts(bars: DataFrame, rules: QualityRules) -> DataFrame:
    """Evaluate the checks over each bar's trailing window. A violation counts until it falls out of the window."""
    window_start = f"first(date) OVER ({_CUMULATIVE_WINDOW})"
    n_rows = f"row_number() OVER ({OLDEST_FIRST})"
    if rules.window_rows is not None:
        window_start = f"coalesce(lag(date, {rules.window_rows - 1:d}) OVER ({OLDEST_FIRST}), {window_start})"
        n_rows = f"least({n_rows}, {rules.window_rows:d})"
    windowed_bars = bars.withColumn("close", F.expr("nanvl(close, NULL)")).selectExpr(
        "*",
        f"{window_start} AS window_start",
        f"{n_rows} AS n_rows",
        f"lead(date) OVER ({OLDEST_FIRST}) AS next_date",
        f"lag(close) IGNORE NULLS OVER ({OLDEST_FIRST}) AS base_close",
        f"lag(IF(close IS NULL, NULL, date)) IGNORE NULLS OVER ({OLDEST_FIRST}) AS base_date",
    )
    checked_bars = windowed_bars.withColumns(
        {
            "invalid": is_invalid(rules),
            "extreme": F.abs(simple_return(F.col("close"), F.col("base_close")))
            >= rules.move_threshold,
            "weekday_completeness": weekday_completeness(
                F.col("n_rows"), F.col("window_start"), F.col("date")
            ),
        }
    )
    return checked_bars.selectExpr(
        "ticker",
        "date",
        "next_date",
        "weekday_completeness",
        f"(max(IF(invalid, date, NULL)) OVER ({_CUMULATIVE_WINDOW}) >= window_start) IS NOT TRUE AS valid_prices",
        f"(max(IF(extreme, base_date, NULL)) OVER ({_CUMULATIVE_WINDOW}) >= window_start) IS NOT TRUE AS no_extreme_moves",
    )


def find_verdict_changes(history: DataFrame) -> DataFrame:
    """Return the dates on which a ticker started failing or recovered, with the checks that changed."""
    run_window = "PARTITION BY ticker ORDER BY as_of"
    change_exprs = (
        f"{flag} != lag({flag}) OVER ({run_window}) AS {flag}_flipped"
        for flag in (*_FLAGS, "passed")
    )
    return (
        history.selectExpr(
            "ticker",
            "as_of",
            "passed",
            f"row_number() OVER ({run_window}) AS run_no",
            *change_exprs,
        )
        .where("passed_flipped OR run_no = 1")
        .selectExpr(
            "*",
            f"CAST(run_no - lag(run_no) OVER ({run_window}) AS BIGINT) AS previous_runs",
        )
        .where("passed_flipped")
        .select(
            "ticker",
            "as_of",
            F.expr("IF(passed, 'recovered', 'failed') AS transition"),
            "previous_runs",
            concat_matching_labels(
                {flag: F.col(f"{flag}_flipped") for flag in _FLAGS}
            ).alias("changed_checks"),
        )
    )
