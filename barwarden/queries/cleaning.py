"""Queries for cleaned bars, data quality findings, and the individual cleaning steps used to trace a value."""

from pyspark.sql import DataFrame, SparkSession

from barwarden.clock import Clock
from barwarden.operators import (
    adjustments,
    cleaning,
    cleaning_findings,
    deduplication,
    returns,
)
from barwarden.operators.selection import with_row_number
from barwarden.profiles import GUIDE
from barwarden.queries.common import SNAPSHOT_CLOCK
from barwarden.schemas import KEY, PRICES
from barwarden.sources.dataset import Dataset


def _read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplication.split_scan_by_key(Dataset(spark, data_dir)["raw_bars"])


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bars, returning the first arrival and the original row count for each key."""
    return deduplication.deduplicate_by_first_arrival(_read_raw_bars(spark, data_dir))


def clean_bars(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Clean raw bars for storage: deduplicate, forward-fill prices and apply defaults."""
    return cleaning.clean_bars(_read_raw_bars(spark, data_dir), clock)


def clean_bars_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw bars with the guide profile, which also backward-fills and drops rows with a null close."""
    return cleaning.clean_bars(
        _read_raw_bars(spark, data_dir), SNAPSHOT_CLOCK, GUIDE
    ).drop("updated_at")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues found during cleaning for each universe ticker."""
    return cleaning_findings.cleaning_report(
        dedup_keep_first(spark, data_dir), Dataset(spark, data_dir)["universe"]
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekdays in each universe ticker's date range that have no raw bar."""
    return cleaning_report(spark, data_dir).select("ticker", "missing_trading_days")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each price column per universe ticker."""
    return cleaning_report(spark, data_dir).select(
        "ticker", *(f"{price_col}_imputed" for price_col in PRICES)
    )


def imputed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing price with the source date of its imputed value."""
    return cleaning_findings.find_imputed_cells(dedup_keep_first(spark, data_dir))


def flag_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deduplicated bars whose close moved more than 50% from the previous close."""
    return cleaning_findings.price_outliers(dedup_keep_first(spark, data_dir))


def flag_low_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deduplicated bars with a volume below 100 shares."""
    return cleaning_findings.find_low_volume_bars(dedup_keep_first(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw bars and report whether their values conflict."""
    return deduplication.duplicate_keys(Dataset(spark, data_dir)["raw_bars"])


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's version history, with the delivery range in which each version was current."""
    return deduplication.build_version_history(Dataset(spark, data_dir)["raw_bars"])


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated bar's row number by date and its ingestion sequence number."""
    return with_row_number(dedup_keep_first(spark, data_dir)).select(
        *KEY, "row_no", "ingest_seq"
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the prices of the deduplicated bars."""
    return cleaning.fill_forward(dedup_keep_first(spark, data_dir)).select(
        *KEY, *PRICES
    )


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, the prices and volumes of the deduplicated bars."""
    columns = GUIDE.cleaning.filled_columns
    return cleaning.fill_both_ways(dedup_keep_first(spark, data_dir), columns).select(
        *KEY, *columns
    )


def drop_null_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``forward_backward_fill`` and drop tickers whose closes are all null."""
    return cleaning.drop_null_close(forward_backward_fill(spark, data_dir))


def default_dividend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated bar's dividend, defaulting to 0.0 when missing."""
    return cleaning.fill_null_dividend(dedup_keep_first(spark, data_dir)).select(
        *KEY, "dividend"
    )


def stamp_updated_at(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return each deduplicated bar's arrival and load timestamps."""
    return cleaning.with_load_timestamp(
        dedup_keep_first(spark, data_dir), clock
    ).select(*KEY, "received_at", "updated_at")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deduplicated bar's row number, filled close, and returns relative to the previous and next bars."""
    return returns.compute_daily_returns(dedup_keep_first(spark, data_dir))


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored bar's return relative to the previous bar, using forward-filled closes."""
    return _compute_stored_returns(spark, data_dir).select(*KEY, "daily_return")


def reverse_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored bar's return relative to the next bar, using forward-filled closes."""
    return _compute_stored_returns(spark, data_dir).select(*KEY, "reverse_return")


def _compute_stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_daily_returns(
        deduplication.replace_nan_with_null(Dataset(spark, data_dir)["stored_bars"])
    )


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the provider's split and dividend adjustment factor to the prices of the deduplicated bars."""
    return adjustments.adjust_prices(dedup_keep_first(spark, data_dir)).select(
        *KEY, "factor", *PRICES
    )


def back_adjust_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes using the deduplicated bars' splits and dividends, and compare with the provider's values."""
    return adjustments.back_adjust(dedup_keep_first(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored bars to weekly and monthly intervals."""
    return adjustments.resample(Dataset(spark, data_dir)["stored_bars"])
