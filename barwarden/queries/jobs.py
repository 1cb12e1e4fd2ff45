"""End-to-end batch job queries."""

import logging
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barwarden.clock import Clock, DateRange
from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators.coverage import ticker_spans
from barwarden.operators.selection import union_with_labels
from barwarden.plans.audit_trail import RUN_COUNT_COLUMNS
from barwarden.plans.backfill import backfill
from barwarden.plans.catch_up import CatchUpJob
from barwarden.plans.consolidation import consolidate
from barwarden.plans.daily import DailyJob
from barwarden.plans.drop_load import load_drops
from barwarden.plans.rebasing import rebase_bars
from barwarden.plans.recovery_drill import run_recovery_drill
from barwarden.plans.table_repair import repair_bars
from barwarden.profiles import GUIDE, NOTEBOOK, SHIPPED, Profile
from barwarden.queries.common import (
    SNAPSHOT_CLOCK,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from barwarden.sources.dataset import Dataset
from barwarden.sources.drops import DropSource
from barwarden.sources.files import FileSource
from barwarden.sources.provider import ProviderSource, RecordedProvider

logger = logging.getLogger(__name__)


def _create_raw_bars_job(
    dataset: Dataset, clock: Clock, profile: Profile = SHIPPED
) -> DailyJob:
    """Create a job that loads the dataset's raw bars into a warehouse seeded with its stored bars."""
    source = FileSource(dataset.path("raw_bars"))
    return DailyJob(
        source, dataset["universe"], create_seeded_warehouse(dataset), clock, profile
    )


def _create_provider_job(
    dataset: Dataset, clock: Clock, profile: Profile = SHIPPED
) -> DailyJob:
    """Create a job that loads the recorded provider responses into a warehouse seeded with the stored bars."""
    source = ProviderSource(RecordedProvider(dataset["provider_replies"]))
    return DailyJob(
        source, dataset["universe"], create_seeded_warehouse(dataset), clock, profile
    )


def daily_run(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Upsert the raw bars into the stored bars and return the quality report for the ticker universe."""
    return _create_raw_bars_job(Dataset(spark, data_dir), clock).run().quality


def daily_run_guide(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run ``daily_run`` with the guide profile, which adds issue descriptions to the report."""
    return _create_raw_bars_job(Dataset(spark, data_dir), clock, GUIDE).run().quality


def daily_load(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Upsert the raw bars into the stored bars and return the resulting table."""
    job = _create_raw_bars_job(Dataset(spark, data_dir), clock)
    job.load()
    return job.table.read()


def resume_after_stop(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Interrupt and restart the load to test recovery. The resulting table should match ``daily_load``."""
    job = _create_raw_bars_job(Dataset(spark, data_dir), clock)
    run_recovery_drill(job)
    return job.table.read()


def upsert_extended(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run ``daily_load`` with the guide profile: a five-year lookback with adjusted closes and splits."""
    job = _create_raw_bars_job(Dataset(spark, data_dir), clock, GUIDE)
    job.load()
    return job.table.read()


def provider_run(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run the provider job and return each ticker's fetch status, row counts, latest date and quality result."""
    job = _create_provider_job(Dataset(spark, data_dir), clock)
    result = job.run()
    return (
        result.fetch_statuses.select("ticker", "status")
        .join(result.cleaning, "ticker")
        .join(result.quality, "ticker")
        .join(ticker_spans(job.table.read()), "ticker", "left")
        .selectExpr(
            "ticker",
            "status",
            "clean_rows AS rows_loaded",
            "coalesce(n_rows, 0) AS rows_stored",
            "last_date AS latest_date",
            "passed",
        )
    )


def daily_run_notebook(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run the provider job with the notebook profile and return the quality report with a ``fetched`` flag."""
    result = _create_provider_job(Dataset(spark, data_dir), clock, NOTEBOOK).run()
    return result.fetch_statuses.selectExpr("ticker", "status = 'ok' AS fetched").join(
        result.quality, "ticker"
    )


def bootstrap_or_check(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the startup job's reports for an empty table and for a table seeded with the stored bars."""
    seeded_job = _create_raw_bars_job(Dataset(spark, data_dir), clock, GUIDE)
    empty_job = replace(seeded_job, warehouse=create_empty_warehouse(spark))
    return union_with_labels(
        {
            "empty": _build_startup_report(empty_job),
            "filled": _build_startup_report(seeded_job),
        },
        "start_state",
    )


def _build_startup_report(job: DailyJob) -> DataFrame:
    result = job.start_up()
    return result.quality.join(
        ticker_spans(job.table.read()), "ticker", "left"
    ).selectExpr(
        "ticker",
        f"'{'loaded' if result.loaded else 'checked'}' AS action",
        "coalesce(n_rows, 0) AS rows_stored",
        "issue_description",
        f"{result.audit.passed} AS audit_passed",
    )


def run_and_verify(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Load, check quality and audit as the ``run`` command does, and return a one-row table readiness summary."""
    result = _create_raw_bars_job(Dataset(spark, data_dir), clock).run_and_verify()
    if result.error is not None:
        raise result.error
    return result.quality.selectExpr(
        "count(*) AS tickers_graded",
        "count_if(passed) AS tickers_passed",
        *(f"{count}L AS {name}" for name, count in asdict(result.audit.counts).items()),
        f"{result.audit.passed} AS ready",
    )


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into an empty table and return the inserted and replaced row counts per run."""
    dataset = Dataset(spark, data_dir)
    return CatchUpJob(
        dataset["raw_bars"], dataset["universe"], create_empty_warehouse(spark)
    ).run(dataset["deliveries"])


def run_audit(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the audit trail of three runs on the same table, where the second fails on missing input."""
    job = _create_raw_bars_job(Dataset(spark, data_dir), clock)
    job.run()
    try:
        replace(job, source=FileSource(job.warehouse.folder("undelivered").path)).run()
    except AnalysisException as error:
        logger.info("the run without input failed: %s", error)
    job.run()
    return job.warehouse.audit_trail.read().select(
        "run_no", "status", *RUN_COUNT_COLUMNS, "error", "seconds"
    )


def drop_folder_load(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Load the drop folder files into a new table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    load_drops(dataset["drop_files"], dataset["universe"], warehouse, clock)
    return warehouse.bars().read()


def backfill_gaps(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Backfill missing trading sessions from the raw bars and return the number of bars recovered per gap."""
    dataset = Dataset(spark, data_dir)
    return backfill(
        _create_raw_bars_job(dataset, clock),
        ExchangeCalendar.from_holidays(dataset["holidays"]),
    )


def adjusted_run(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Load adjusted prices into a new table and return the bars with each ticker's ``passed`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    job = DailyJob(
        FileSource(dataset.path("raw_bars")),
        dataset["universe"],
        warehouse,
        clock,
        adjusted=True,
    )
    quality_df = job.run().quality.select("ticker", "passed")
    return job.table.read().join(quality_df, "ticker")


def interval_load(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Resample the raw bars into new weekly and monthly tables and return their union, labeled by interval."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    source = FileSource(dataset.path("raw_bars"))
    bars_by_interval = {}
    for interval in ("1wk", "1mo"):
        job = DailyJob(
            source, dataset["universe"], replace(warehouse, interval=interval), clock
        )
        job.load()
        bars_by_interval[interval] = job.table.read()
    return union_with_labels(bars_by_interval, "bar_interval")


def interval_top_up(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SNAPSHOT_CLOCK,
    lookback_days: int = 12,
) -> DataFrame:
    """Run ``interval_load`` as a historical load, then an incremental load of ``lookback_days`` starting mid-period."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    source = FileSource(dataset.path("raw_bars"))
    bars_by_interval = {}
    for interval in ("1wk", "1mo"):
        job = DailyJob(
            source, dataset["universe"], replace(warehouse, interval=interval), clock
        )
        replace(
            job, clock=replace(clock, as_of=clock.as_of - timedelta(lookback_days))
        ).load()
        replace(job, dates=DateRange.lookback(clock.as_of, lookback_days)).load()
        bars_by_interval[interval] = job.table.read()
    return union_with_labels(bars_by_interval, "bar_interval")


def rebase_histories(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Rebase stored price histories restated by the raw bars and return the table with the adjustment factors."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    factors_df = rebase_bars(warehouse, dataset["raw_bars"], clock)
    return (
        warehouse.bars()
        .read()
        .join(factors_df.select("ticker", "factor"), "ticker", "left")
    )


def repair_table(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Repair audit violations using the raw bars and return the repaired table and the quarantined rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    audit = repair_bars(warehouse, dataset["raw_bars"], clock)
    logger.info("violations after the repair: %s", audit.errors)
    bars_by_location = {
        "table": warehouse.bars().read(),
        "quarantine": warehouse.quarantined_bars().read(),
    }
    return union_with_labels(bars_by_location, "place")


def consolidate_sources(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Consolidate the raw, provider and drop folder bars into one table, choosing the most common close per key."""
    dataset = Dataset(spark, data_dir)
    sources = {
        "feed": FileSource(dataset.path("raw_bars")),
        "provider": ProviderSource(RecordedProvider(dataset["provider_replies"])),
        "files": DropSource(dataset["drop_files"]),
    }
    return consolidate(
        sources, dataset["universe"], create_empty_warehouse(spark), clock
    )
