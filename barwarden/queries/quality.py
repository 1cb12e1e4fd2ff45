"""Data quality queries for the ticker universe: reports, derived views and individual checks with their metrics."""

from pyspark.sql import DataFrame, SparkSession

from barwarden.clock import Clock
from barwarden.operators import quality, quality_views
from barwarden.operators.browsing import explode_requested_tickers
from barwarden.operators.cleaning import clean_bars
from barwarden.operators.quality_history import (
    collect_run_dates,
    find_verdict_changes,
    compute_verdicts_as_of,
)
from barwarden.plans.daily import grade_table
from barwarden.plans.publication import publish_trusted, record_verdicts
from barwarden.plans.table_audit import audit_incrementally
from barwarden.profiles import GUIDE, NOTEBOOK, PROFILES, SHIPPED, Completeness, Profile
from barwarden.queries.common import (
    SNAPSHOT_CLOCK,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from barwarden.sources.dataset import Dataset


def _build_report(
    dataset: Dataset, clock: Clock, profile: Profile = SHIPPED
) -> DataFrame:
    return quality.quality_report(
        dataset["stored_bars"], dataset["universe"], clock, profile.quality
    )


def _grade_stored_bars(
    dataset: Dataset, clock: Clock, profile: Profile = SHIPPED
) -> DataFrame:
    return quality.grade(
        dataset["stored_bars"], dataset["universe"], clock, profile.quality
    )


def _check_freshness(
    dataset: Dataset, clock: Clock, profile: Profile = SHIPPED
) -> DataFrame:
    return quality.freshness(
        dataset["stored_bars"], dataset["universe"], clock, profile.quality
    )


def quality_report(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the quality report for every ticker in the universe using the default rules."""
    return _build_report(Dataset(spark, data_dir), clock)


def quality_report_notebook(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the quality report using a 24-hour freshness limit and weekday completeness."""
    return _build_report(Dataset(spark, data_dir), clock, NOTEBOOK)


def quality_report_guide(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the quality report over each ticker's full history, with issue descriptions."""
    return _build_report(Dataset(spark, data_dir), clock, GUIDE)


def grade_warehouse(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run ``quality_report`` on a partitioned table, scanning older partitions only for tickers with too few bars."""
    dataset = Dataset(spark, data_dir)
    return grade_table(create_seeded_warehouse(dataset), dataset["universe"], clock)


def grade_after_audit(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run ``grade_warehouse`` after an audit, using its counts to locate older bars of delisted and sparse tickers."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    audit_incrementally(warehouse, clock.as_of)
    return grade_table(warehouse, dataset["universe"], clock)


def trusted_tickers(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the quality report for the cleaned raw bars, using weekday completeness to detect gaps. Writes nothing."""
    dataset = Dataset(spark, data_dir)
    profile = SHIPPED.with_quality(completeness=Completeness.WEEKDAYS)
    return quality.quality_report(
        clean_bars(dataset["raw_bars"], clock),
        dataset["universe"],
        clock,
        profile.quality,
    )


def quality_summary(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return pass/fail totals and failure counts per check for each profile."""
    dataset = Dataset(spark, data_dir)
    rule_sets = {name: profile.quality for name, profile in PROFILES.items()}
    return quality_views.summarize_quality(
        dataset["stored_bars"], dataset["universe"], clock, rule_sets
    )


def failed_tickers(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the failing tickers and their latest violation dates for alerting."""
    return quality_views.get_failed_tickers(
        _grade_stored_bars(Dataset(spark, data_dir), clock)
    )


def quality_matrix(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return a ticker-by-check matrix of 0/1 results for a heat map."""
    return quality_views.build_quality_matrix(
        _build_report(Dataset(spark, data_dir), clock)
    )


def completeness_vs_target(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compare weekday completeness to the target for each ticker in the browse requests."""
    dataset = Dataset(spark, data_dir)
    requested_tickers_df = explode_requested_tickers(dataset["browse_requests"])
    return quality_views.compare_completeness_to_target(
        dataset["stored_bars"], dataset["universe"], requested_tickers_df, clock
    )


def move_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars and tickers that would fail at each price move threshold."""
    dataset = Dataset(spark, data_dir)
    return quality_views.sweep_move_thresholds(
        dataset["stored_bars"], dataset["universe"]
    )


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticker's quality results as of every run date to a history table and return the table."""
    dataset = Dataset(spark, data_dir)
    return record_verdicts(
        dataset["stored_bars"],
        dataset["universe"],
        collect_run_dates(dataset["deliveries"]),
        create_empty_warehouse(spark),
    )


def quality_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run dates on which each ticker started failing or recovered."""
    dataset = Dataset(spark, data_dir)
    return find_verdict_changes(
        compute_verdicts_as_of(
            dataset["stored_bars"],
            dataset["universe"],
            collect_run_dates(dataset["deliveries"]),
        )
    )


def publish_trusted_bars(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Publish and return the stored bars of tickers that pass the quality checks."""
    dataset = Dataset(spark, data_dir)
    return publish_trusted(
        dataset["stored_bars"],
        dataset["universe"],
        create_empty_warehouse(spark),
        clock,
    ).bars


def fresh_business_day(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Check whether each ticker has a bar for the last business day or later."""
    return _check_freshness(Dataset(spark, data_dir), clock).select(
        "ticker", "latest_date", "fresh"
    )


def freshness_hours(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the hours elapsed since market close on each ticker's latest date."""
    return _check_freshness(Dataset(spark, data_dir), clock).select(
        "ticker", "latest_date", "freshness_hours"
    )


def fresh_max_age(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Check whether each ticker's latest date began less than 24 hours ago."""
    return _check_freshness(Dataset(spark, data_dir), clock, NOTEBOOK).select(
        "ticker", "freshness_hours", "fresh"
    )


def fresh_calendar_day(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Check whether each ticker has a bar for the previous calendar day or later."""
    return _check_freshness(Dataset(spark, data_dir), clock, GUIDE).select(
        "ticker", "latest_date", "fresh"
    )


def completeness_observed(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Measure completeness against the observed dates in each ticker's window. Only tickers with no bars fail."""
    complete_flags_df = _check_freshness(Dataset(spark, data_dir), clock).selectExpr(
        "ticker", "latest_date IS NOT NULL AS complete"
    )
    return complete_flags_df.selectExpr(
        "ticker", "double(complete) AS completeness", "complete"
    )


def completeness_weekday(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Measure completeness as the ratio of bars to weekdays in each ticker's window."""
    return _grade_stored_bars(Dataset(spark, data_dir), clock, NOTEBOOK).select(
        "ticker", "completeness", "complete"
    )


def completeness_trailing(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Measure completeness over the 30 calendar days leading up to each ticker's latest bar."""
    return _grade_stored_bars(Dataset(spark, data_dir), clock, GUIDE).select(
        "ticker", "completeness", "complete"
    )


def valid_prices(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Validate the closes and volumes in each ticker's window and report the latest invalid date."""
    return _grade_stored_bars(Dataset(spark, data_dir), clock).select(
        "ticker", "valid_prices", "last_invalid_date"
    )


def no_extreme_moves(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Check each ticker's window for extreme price moves and report the date of the latest one."""
    return _grade_stored_bars(Dataset(spark, data_dir), clock).select(
        "ticker", "no_extreme_moves", "last_extreme_date"
    )


def issue_description(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return a description of each ticker's failed checks under the default rules."""
    profile = SHIPPED.with_quality(describe_issues=True)
    return _build_report(Dataset(spark, data_dir), clock, profile).select(
        "ticker", "issue_description"
    )
