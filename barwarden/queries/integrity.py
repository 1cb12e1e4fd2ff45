"""Integrity queries for the stored table: audits, rule violations and universe coverage."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from barwarden.clock import Clock
from barwarden.operators import coverage, integrity, selection
from barwarden.operators.updates import get_latest_updates
from barwarden.plans.table_audit import audit_incrementally, audit_table
from barwarden.profiles import SHIPPED
from barwarden.queries.common import (
    SNAPSHOT_CLOCK,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from barwarden.schemas import LONG, STRING, build_schema
from barwarden.session import literal_frame
from barwarden.sources.dataset import Dataset
from barwarden.storage.workspace import new_temp_folder


def _audit_tables(
    spark: SparkSession,
    table_paths: dict[str, str],
    clock: Clock,
    expected_tickers: DataFrame | None = None,
) -> DataFrame:
    reports = {
        name: audit_table(spark, path, clock.as_of, expected_tickers).report(spark)
        for name, path in table_paths.items()
    }
    return selection.union_with_labels(reports, "table_name")


def _create_empty_table(spark: SparkSession) -> str:
    table = create_empty_warehouse(spark).bars()
    table.create()
    return table.location


def integrity_report(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Audit the stored bars, the raw bars, an empty table and a missing table."""
    dataset = Dataset(spark, data_dir)
    table_paths = {
        "stored_bars": dataset.path("stored_bars"),
        "raw_bars": dataset.path("raw_bars"),
        "empty": _create_empty_table(spark),
        "missing": new_temp_folder(spark, "bars").path,
    }
    return _audit_tables(spark, table_paths, clock).drop("severity")


def integrity_report_guide(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Audit the stored bars and an empty table, treating a low ticker count as a warning rather than an error."""
    dataset = Dataset(spark, data_dir)
    table_paths = {
        "stored_bars": dataset.path("stored_bars"),
        "empty": _create_empty_table(spark),
    }
    return _audit_tables(spark, table_paths, clock, dataset["universe"])


def audit_after_upsert(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return audit counts before and after an upsert; the second audit recounts only the rewritten partitions."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    counts_before = asdict(audit_incrementally(warehouse, clock.as_of).counts)
    warehouse.bars().upsert(get_latest_updates(dataset["bar_updates"]))
    counts_after = asdict(audit_incrementally(warehouse, clock.as_of).counts)
    rows = [{"moment": "before", **counts_before}, {"moment": "after", **counts_after}]
    return literal_frame(
        spark, rows, build_schema(moment=STRING, **dict.fromkeys(counts_before, LONG))
    )


def ticker_count_warning(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Report whether the stored table is empty and how many fewer tickers it has than the universe."""
    dataset = Dataset(spark, data_dir)
    audit = audit_table(
        spark, dataset.path("stored_bars"), clock.as_of, dataset["universe"]
    )
    return audit.report(spark).where("severity = 'warning'")


def integrity_violations(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the stored bars that fail the audit, with one row per violated rule."""
    return integrity.find_violations(
        Dataset(spark, data_dir)["stored_bars"], clock.as_of
    )


def future_dates(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the stored bars dated after the as-of date, with all columns."""
    return integrity.future_dates(Dataset(spark, data_dir)["stored_bars"], clock.as_of)


def non_positive_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars whose close is zero or negative, with all columns."""
    return integrity.non_positive_closes(Dataset(spark, data_dir)["stored_bars"])


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with inconsistent OHLC prices."""
    return integrity.find_inconsistent_bars(Dataset(spark, data_dir)["stored_bars"])


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers in the stored bars."""
    return selection.distinct_tickers(Dataset(spark, data_dir)["stored_bars"])


def ticker_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bar count and date range for each ticker."""
    return coverage.ticker_spans(
        selection.drop_null_keys(Dataset(spark, data_dir)["raw_bars"])
    )


def sessions_in_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of each stored ticker's quality window and the count of distinct stored dates in it."""
    bars = Dataset(spark, data_dir)["stored_bars"]
    return coverage.count_sessions_in_span(
        bars,
        coverage.ticker_spans(
            selection.get_latest_bars(bars, SHIPPED.quality.window_rows)
        ),
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each universe or stored ticker as covered, missing or not requested."""
    dataset = Dataset(spark, data_dir)
    return coverage.universe_coverage(dataset["stored_bars"], dataset["universe"])


def staleness_report(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Report each universe ticker's staleness against the 24-hour freshness target and 72-hour alert threshold."""
    dataset = Dataset(spark, data_dir)
    return coverage.staleness(dataset["stored_bars"], dataset["universe"], clock)


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw tickers that a load skips because they match the universe only after normalization."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_symbol_variants(dataset["raw_bars"], dataset["universe"])


def reconcile_raw_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's latest bars with the stored bars to find unloaded dates and restated histories."""
    dataset = Dataset(spark, data_dir)
    return coverage.reconcile(dataset["raw_bars"], dataset["stored_bars"])
