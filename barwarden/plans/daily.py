"""Daily job that extracts, cleans and upserts bars, then runs quality checks for every ticker in the universe.

Failed checks are reported but do not block the load or raise. Every step is idempotent, so any failure can be
recovered by rerunning the job with the same arguments.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barwarden.clock import Clock, DateRange
from barwarden.operators.adjustments import INTERVAL_UNITS, adjust_history
from barwarden.operators.cleaning import impute_missing_values, with_load_timestamp
from barwarden.operators.cleaning_findings import (
    FINDINGS,
    count_findings,
    with_findings,
)
from barwarden.operators.deduplication import deduplicate_by_first_arrival
from barwarden.operators.quality import quality_report
from barwarden.operators.selection import filter_to_universe
from barwarden.plans.intervals import (
    forward_fill_from_stored,
    store_and_resample_daily_bars,
    expand_to_full_periods,
)
from barwarden.plans.table_audit import TableAudit, audit_incrementally
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, Profile
from barwarden.schemas import DAILY
from barwarden.sources.base import BarSource, Extract
from barwarden.storage.layout import BatchSize
from barwarden.storage.lookback import read_lookback_bars
from barwarden.storage.tables import KeyedTable, UpsertResult
from barwarden.storage.tallies import WriteMetrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Outputs of a job run. The reports are also saved in the warehouse by run date."""

    quality: DataFrame | None = None
    cleaning: DataFrame | None = None
    fetch_statuses: DataFrame | None = None
    audit: TableAudit | None = None
    error: Exception | None = None
    rejects: DataFrame | None = None

    @property
    def loaded(self) -> bool:
        """Whether the job extracted and stored bars."""
        return self.cleaning is not None


@dataclass(frozen=True)
class DailyJob:
    """ETL job for one universe, source, warehouse and run time. ``dates`` defaults to the profile's range.

    If ``adjusted`` is set, prices are stored on the provider's adjusted basis so splits do not appear as price moves.
    A daily source is resampled to the warehouse's interval in full periods; see ``plans.intervals``.
    """

    source: BarSource
    universe: DataFrame
    warehouse: Warehouse
    clock: Clock
    profile: Profile = SHIPPED
    dates: DateRange | None = None
    adjusted: bool = False

    def __post_init__(self) -> None:
        source_interval = self.source.interval
        target_interval = self.warehouse.interval
        if source_interval != target_interval and (
            source_interval != DAILY or target_interval not in INTERVAL_UNITS
        ):
            raise ValueError(
                f"bars of interval {source_interval} cannot be loaded at interval {target_interval}"
            )

    @property
    def table(self) -> KeyedTable:
        """The bar table with the profile's schema."""
        return self.warehouse.bars(self.profile.schema)

    @property
    def load_dates(self) -> DateRange:
        """The date range to load, expanded to full periods."""
        requested_dates = self.dates or self.profile.dates(self.clock.as_of)
        return expand_to_full_periods(
            requested_dates,
            self.warehouse.interval,
            self.profile.history(self.clock.as_of),
        )

    def load(self) -> None:
        """Extract, clean and upsert bars without generating reports."""
        with self.warehouse.audit_trail.recording("load", self.clock) as run, run.stage(
            "load"
        ):
            self.table.create()
            extract = self.extract()
            run.counts["rows_loaded"] = self._store(
                self._at_interval(self.kept_bars(extract)), extract
            ).n_rows

    def run(self) -> RunResult:
        """Load bars, write the cleaning report and run quality checks on the updated table.

        Audit trail metrics are collected while the bars and reports are written.
        """
        cleaning_metrics = WriteMetrics(tickers_loaded="count_if(clean_rows > 0)")
        quality_metrics = WriteMetrics(
            tickers_requested="count(*)", tickers_passed="count_if(passed)"
        )
        with self.warehouse.audit_trail.recording("daily", self.clock) as run:
            with run.stage("extract"):
                self.table.create()
                extract = self.extract()
                statuses = (
                    None
                    if extract.statuses is None
                    else self._keep("fetch_statuses", extract.statuses)
                )
            with run.stage("load"):
                flagged_bars = with_findings(
                    self._at_interval(self.kept_bars(extract)), self.profile.cleaning
                )
                upserted = self._store(flagged_bars, extract, FINDINGS)
            with run.stage("cleaning_report"):
                cleaning = self._keep(
                    "cleaning",
                    cleaning_metrics.watching(
                        count_findings(upserted.rows, self.universe)
                    ),
                )
            with run.stage("grade"):
                report = compute_stored_quality(
                    self.warehouse, self.universe, self.clock, self.profile
                )
                quality = self._keep("quality", quality_metrics.watching(report))
                run.counts = {
                    "rows_loaded": upserted.n_rows,
                    **cleaning_metrics.figures(),
                    **quality_metrics.figures(),
                }
            with run.stage("audit"):
                audit = self.audit() if self.profile.audit_every_run else None
        return RunResult(quality, cleaning, statuses, audit, rejects=extract.rejects)

    def grade(self) -> DataFrame:
        """Run quality checks on the stored bars for the whole universe and save the report."""
        return grade_table(self.warehouse, self.universe, self.clock, self.profile)

    def audit(self) -> TableAudit:
        """Audit the whole table, including tickers outside the universe. Only changed partitions are recounted."""
        expected_universe = self.universe if self.profile.warn_on_few_tickers else None
        return audit_incrementally(self.warehouse, self.clock.as_of, expected_universe)

    def start_up(self) -> RunResult:
        """Run the full job if the table is empty; otherwise run only the quality checks and the audit."""
        self.table.create()
        if not self.table.read().isEmpty():
            return RunResult(quality=self.grade(), audit=self.audit())
        result = self.run()
        return replace(result, audit=result.audit or self.audit())

    def run_and_verify(self) -> RunResult:
        """Run the job and audit the table, even if the run fails. Raises only if table creation fails."""
        self.table.create()
        try:
            result = self.run()
        except Exception as error:
            logger.exception("the run failed; auditing the table as it is")
            return RunResult(audit=self.audit(), error=error)
        return replace(result, audit=result.audit or self.audit())

    def extract(self) -> Extract:
        """Extract the universe's bars from the source and quarantine unreadable records."""
        return quarantine_rejects(
            self.source.extract(self.universe, self.load_dates, self.profile.retry),
            self.warehouse,
        )

    def kept_bars(self, extract: Extract) -> DataFrame:
        """Deduplicate bars by first arrival, filter to the universe and adjust prices if configured."""
        bars = filter_to_universe(
            deduplicate_by_first_arrival(extract.bars), self.universe
        )
        if batch_size := self._size(extract):
            bars = self.table.contents().layout.dealt(bars, batch_size)
        return adjust_history(bars) if self.adjusted else bars

    def repaired(self, bars: DataFrame) -> DataFrame:
        """Impute missing values and add the load timestamp."""
        return with_load_timestamp(
            impute_missing_values(bars, self.profile.cleaning), self.clock
        )

    def _at_interval(self, bars: DataFrame) -> DataFrame:
        intervals_match = self.source.interval == self.warehouse.interval
        return (
            bars
            if intervals_match
            else store_and_resample_daily_bars(bars, self.warehouse)
        )

    def _size(self, extract: Extract) -> BatchSize | None:
        """Return the batch size for daily bars from files, which lets imputation and the write share one shuffle."""
        if extract.n_bars is None or self.warehouse.interval != DAILY:
            return None
        dates = self.load_dates
        return BatchSize(
            extract.n_bars,
            self.table.contents().layout.grain.count(dates.start, dates.end),
        )

    def _store(
        self, bars: DataFrame, extract: Extract, extra_columns: Sequence[str] = ()
    ) -> UpsertResult:
        if batch_size := self._size(extract):
            return self.table.for_dealt(batch_size).upsert(
                self.repaired(bars), extra_columns
            )
        if self.warehouse.interval != DAILY:
            bars = forward_fill_from_stored(
                bars, self.warehouse, self.table, self.profile.cleaning.filled_columns
            )
        return self.table.upsert(
            self.repaired(bars),
            extra_columns,
            "ingest_seq" if "ingest_seq" in bars.columns else None,
        )

    def _keep(self, name: str, report: DataFrame) -> DataFrame:
        return self.warehouse.keep_report(name, report, self.clock.as_of)


def quarantine_rejects(extract: Extract, warehouse: Warehouse) -> Extract:
    """Upsert any rejected records into the warehouse and return the extract with the stored rejects."""
    if extract.rejects is None:
        return extract
    quarantined = warehouse.rejected_records().upsert(extract.rejects)
    logger.warning(
        "%d records or files could not be read and were quarantined", quarantined.n_rows
    )
    return replace(extract, rejects=quarantined.rows)


def compute_stored_quality(
    warehouse: Warehouse, universe: DataFrame, clock: Clock, profile: Profile = SHIPPED
) -> DataFrame:
    """Compute the quality report for stored bars, reading old partitions only for tickers whose window needs them."""
    table = warehouse.bars()
    window_rows = profile.quality.window_rows
    if window_rows is None:
        contents = table.contents()
        bars = contents.scan(
            contents.partitions(buckets=contents.layout.buckets_of(universe))
        )
    else:
        bars = read_lookback_bars(
            table,
            universe,
            window_rows,
            clock.as_of,
            warehouse.days_per_bar,
            counts=warehouse.audit_counts,
        )
    return quality_report(bars, universe, clock, profile.quality)


def grade_table(
    warehouse: Warehouse, universe: DataFrame, clock: Clock, profile: Profile = SHIPPED
) -> DataFrame:
    """Run quality checks on the warehouse's bars and save the report under ``clock.as_of``."""
    return warehouse.keep_report(
        "quality",
        compute_stored_quality(warehouse, universe, clock, profile),
        clock.as_of,
    )
