"""Detect calendar gaps in each ticker's bars and plan the date ranges to refetch.

Gaps are detected by comparing the weekday or session numbers of consecutive bars. Tickers are never joined to a full
calendar, so the cost scales with the number of bars and gaps.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import NEW_YORK_CLOSE, DateRange, MarketClose
from barwarden.functions.dates import (
    is_weekday,
    market_close_utc,
    numbers_between,
    previous_business_day,
    weekday_number,
    date_from_weekday_number,
)
from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators.cleaning import fill_forward
from barwarden.operators.coverage import ticker_spans
from barwarden.operators.selection import (
    OLDEST_FIRST,
    distinct_tickers,
    filter_to_universe,
    union_by_name,
    drop_null_keys,
)
from barwarden.schemas import KEY


def find_calendar_gaps(bars: DataFrame) -> DataFrame:
    """Find the missing weekdays between each ticker's first and last bar. ``bars`` may contain duplicate keys."""
    missing_weekdays = numbers_between(
        weekday_number(F.date_add("date", 1)), weekday_number("next_date")
    )
    return (
        drop_null_keys(bars)
        .select(*KEY)
        .distinct()
        .selectExpr(*KEY, f"lead(date) OVER ({OLDEST_FIRST}) AS next_date")
        .select("ticker", F.explode(missing_weekdays).alias("number"))
        .select("ticker", date_from_weekday_number(F.col("number")).alias("date"))
    )


def forward_fill_weekday_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill closes over every weekday in each ticker's date range, recording the source date of each close."""
    closes = bars.selectExpr(
        *KEY,
        "nanvl(close, NULL) AS close",
        "IF(nanvl(close, NULL) IS NULL, NULL, date) AS source_date",
    )
    covered_weekdays = numbers_between(
        weekday_number("date"), weekday_number("next_date")
    )
    day = date_from_weekday_number(F.col("number"))
    return (
        fill_forward(closes, ["close", "source_date"])
        .selectExpr(
            "*", f"coalesce(lead(date) OVER ({OLDEST_FIRST}), date + 1) AS next_date"
        )
        .withColumn("number", F.explode(covered_weekdays))
        .select(
            "ticker",
            day.alias("date"),
            "close",
            "source_date",
            (day == F.col("date")).alias("has_bar"),
        )
    )


def session_times(
    bars: DataFrame, market_close: MarketClose = NEW_YORK_CLOSE
) -> DataFrame:
    """Return each bar's previous business day, UTC close time and number of weekdays skipped since the previous bar."""
    return bars.selectExpr(
        *KEY, f"lag(date) OVER ({OLDEST_FIRST}) + 1 AS gap_start"
    ).select(
        *KEY,
        previous_business_day("date").alias("previous_business_day"),
        market_close_utc(F.col("date"), market_close).alias("close_utc"),
        (weekday_number("date") - weekday_number("gap_start")).alias(
            "weekdays_skipped"
        ),
    )


def session_completeness(
    bars: DataFrame,
    universe: DataFrame,
    calendar: ExchangeCalendar,
    threshold: float = 0.98,
) -> DataFrame:
    """Compute the fraction of exchange sessions that have a bar, per universe ticker and year in its date range."""
    by_year = "PARTITION BY ticker ORDER BY stored_year"
    unbounded_window = (
        f"{by_year} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    stored_years = bars.groupBy("ticker", F.expr("year(date) AS stored_year")).agg(
        F.count_if(calendar.is_session("date")).alias("sessions"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )
    years = (
        filter_to_universe(stored_years, universe)
        .selectExpr(
            "*",
            f"min(first_date) OVER ({unbounded_window}) AS span_start",
            f"max(last_date) OVER ({unbounded_window}) + 1 AS span_end",
            f"coalesce(lead(stored_year) OVER ({by_year}) - 1, stored_year) AS through_year",
        )
        .selectExpr(
            "*", "explode(sequence(stored_year, through_year)) AS calendar_year"
        )
    )
    start = calendar.session_number(
        F.expr("greatest(span_start, make_date(calendar_year, 1, 1))")
    )
    end = calendar.session_number(
        F.expr("least(span_end, make_date(calendar_year + 1, 1, 1))")
    )
    completeness = F.expr("stored_sessions / expected_sessions")
    return (
        years.select(
            "ticker",
            "calendar_year",
            (end - start).alias("expected_sessions"),
            F.expr("IF(calendar_year = stored_year, sessions, 0) AS stored_sessions"),
        )
        .where("expected_sessions > 0")
        .withColumns(
            {"completeness": completeness, "complete": completeness > threshold}
        )
    )


def find_market_wide_gaps(
    bars: DataFrame,
    calendar: ExchangeCalendar,
    before: date,
    outage_threshold: float = 0.5,
) -> DataFrame:
    """Count active tickers and tickers with a bar per weekday, and classify each day as holiday, outage or normal."""
    # Each date range adds and subtracts its ticker count within each year, so the running sum can be partitioned by year.
    spans = (
        ticker_spans(bars)
        .groupBy("first_date", "last_date")
        .agg(F.expr("count(*) AS tickers"))
    )
    deltas = spans.selectExpr(
        "*", "explode(sequence(year(first_date), year(last_date))) AS year"
    ).selectExpr(
        "year",
        """stack(2, greatest(first_date, make_date(year, 1, 1)), tickers,
                    least(last_date + 1, make_date(year + 1, 1, 1)), -tickers) AS (date, step)""",
    )
    daily_counts = bars.groupBy("date").agg(
        F.expr("year(date) AS year"), F.expr("count(*) AS present")
    )
    by_date = "PARTITION BY year ORDER BY date"
    missing_share = F.expr("(active_tickers - present_tickers) / active_tickers")
    day_kind = (
        F.when(calendar.is_holiday("date"), "holiday")
        .when(missing_share > outage_threshold, "outage")
        .otherwise("normal")
    )
    return (
        union_by_name([deltas, daily_counts])
        .groupBy("year", "date")
        .agg(
            F.expr("sum(step) AS step"), F.expr("coalesce(sum(present), 0) AS present")
        )
        .selectExpr(
            "*",
            f"sum(step) OVER ({by_date}) AS active_tickers",
            f"lead(date) OVER ({by_date}) AS next_date",
        )
        .where("active_tickers > 0")
        .selectExpr(
            "*", "explode(sequence(0, datediff(next_date, date) - 1)) AS days_on"
        )
        .selectExpr(
            "date + days_on AS date",
            "active_tickers",
            "IF(days_on = 0, present, 0) AS present_tickers",
        )
        .where(is_weekday("date") & (F.col("date") < before))
        .withColumns({"missing_share": missing_share, "day_kind": day_kind})
    )


def build_refetch_plan(
    bars: DataFrame,
    universe: DataFrame,
    calendar: ExchangeCalendar,
    date_range: DateRange,
) -> DataFrame:
    """Return a date range to refetch for each run of consecutive sessions in which a universe ticker has no close.

    A ticker is checked from its first stored bar onwards, or over all of ``date_range`` if it has no bars.
    ``end_date`` is exclusive.
    """
    start = f"DATE '{date_range.start}'"
    end = f"DATE '{date_range.end}'"
    is_covered = calendar.is_session("date") & F.expr(
        f"date >= {start} AND nanvl(close, NULL) IS NOT NULL"
    )
    # A gap can start after any covered session, or at a ticker's first row if that row is not covered.
    candidate_gaps = (
        distinct_tickers(universe)
        .join(bars.select(*KEY, is_covered.alias("covered")), "ticker", "left")
        .selectExpr("*", f"row_number() OVER ({OLDEST_FIRST}) = 1 AS is_first")
        .where("covered OR is_first")
        .selectExpr(
            "ticker",
            f"IF(covered, date + 1, greatest(date, {start})) AS gap_start",
            f"least(lead(date) OVER ({OLDEST_FIRST}), {end}) AS gap_end",
        )
    )
    return (
        candidate_gaps.where(weekday_number("gap_start") < weekday_number("gap_end"))
        .withColumns(
            {
                "first": calendar.session_number("gap_start"),
                "stop": calendar.session_number("gap_end"),
            }
        )
        .where("first < stop")
        .select(
            "ticker",
            calendar.session_with_number(F.col("first")).alias("start_date"),
            F.date_add(calendar.session_with_number(F.expr("stop - 1")), 1).alias(
                "end_date"
            ),
            F.expr("stop - first AS n_sessions"),
        )
    )


def explode_plan_sessions(plan: DataFrame, calendar: ExchangeCalendar) -> DataFrame:
    """Explode each range from ``build_refetch_plan`` into one row per session ``date``.

    Spark estimates the result to be as small as ``plan``, although one range can span years. The merge hint prevents
    broadcast joins based on that underestimate.
    """
    days = plan.selectExpr("*", "explode(sequence(start_date, end_date - 1)) AS date")
    return days.where(calendar.is_session("date")).hint("merge")
