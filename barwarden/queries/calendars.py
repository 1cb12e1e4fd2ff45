"""Queries that compare bars with the weekday and exchange trading calendars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.functions import dates
from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators import gaps
from barwarden.operators.coverage import ticker_spans
from barwarden.profiles import SHIPPED
from barwarden.queries.common import SNAPSHOT_CLOCK
from barwarden.schemas import KEY
from barwarden.sources.dataset import Dataset


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekdays in each ticker's date range that have no raw bar."""
    return gaps.find_calendar_gaps(Dataset(spark, data_dir)["raw_bars"])


def completeness_exchange_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly completeness per universe ticker, excluding exchange holidays."""
    dataset = Dataset(spark, data_dir)
    calendar = ExchangeCalendar.from_holidays(dataset["holidays"])
    return gaps.session_completeness(
        dataset["stored_bars"], dataset["universe"], calendar
    )


def market_wide_gaps(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compute coverage per weekday across all tickers to distinguish failed loads from holidays."""
    dataset = Dataset(spark, data_dir)
    return gaps.find_market_wide_gaps(
        dataset["stored_bars"],
        ExchangeCalendar.from_holidays(dataset["holidays"]),
        clock.as_of,
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the date ranges to refetch per ticker, avoiding a full history reload."""
    dataset = Dataset(spark, data_dir)
    calendar = ExchangeCalendar.from_holidays(dataset["holidays"])
    return gaps.build_refetch_plan(
        dataset["stored_bars"],
        dataset["universe"],
        calendar,
        SHIPPED.dates(clock.as_of),
    )


def weekday_aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's closes across weekdays, for models that need a gap-free series."""
    return gaps.forward_fill_weekday_closes(Dataset(spark, data_dir)["stored_bars"])


def bar_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's previous business day, UTC close time and count of skipped weekdays."""
    return gaps.session_times(Dataset(spark, data_dir)["stored_bars"])


def previous_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous business day for each stored bar."""
    return bar_session_times(spark, data_dir).select(*KEY, "previous_business_day")


def market_close_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's UTC market close time and arrival delay in hours (negative for provisional bars)."""
    close_utc = dates.market_close_utc(F.col("date"))
    delay_hours = dates.hours_between(close_utc, F.col("received_at"))
    return Dataset(spark, data_dir)["raw_bars"].select(
        "ingest_seq",
        *KEY,
        close_utc.alias("close_utc"),
        delay_hours.alias("hours_after_close")
    )


def business_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ticker's row count and the number of weekdays in its date range."""
    spans = ticker_spans(Dataset(spark, data_dir)["stored_bars"])
    return spans.withColumn(
        "n_weekdays", dates.business_day_count("first_date", "last_date")
    )
