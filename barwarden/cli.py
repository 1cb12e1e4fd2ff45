"""Load, grade and audit daily market bars.

Exit status: 0 on success, 1 if the command failed, 2 for wrong arguments, 3 if the bar table fails its audit.
"""

import argparse
import inspect
import logging
import pkgutil
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwarden.clock import Clock
from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators import browsing
from barwarden.operators.selection import universe_of
from barwarden.plans.backfill import backfill
from barwarden.plans.catch_up import CatchUpJob
from barwarden.plans.daily import DailyJob, RunResult, grade_table
from barwarden.plans.drop_load import load_drops
from barwarden.plans.publication import publish_trusted
from barwarden.plans.rebasing import rebase_bars
from barwarden.plans.repartitioning import repartition_bars
from barwarden.plans.table_audit import TableAudit, audit_incrementally, audit_table
from barwarden.plans.table_repair import repair_bars
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import PROFILES, Profile
from barwarden.schemas import (
    BAR_UPDATES,
    DAILY,
    DELIVERIES,
    EXTENDED_BARS,
    HOLIDAYS,
    RAW_BARS,
    UNIVERSE,
)
from barwarden.session import build_session
from barwarden.sources.files import FILE_FORMATS, FileSource
from barwarden.sources.landing import read_folder
from barwarden.sources.live import LiveProvider
from barwarden.sources.provider import INTERVALS, ProviderSource
from barwarden.storage import snapshots
from barwarden.storage.layout import TICKER_BUCKETS, Grain
from barwarden.storage.lookback import newest_bars
from barwarden.storage.tables import KeyedTable
from barwarden.storage.workspace import scratch
from barwarden.streaming.drops import DropWatcher
from barwarden.streaming.feeds import read_parquet_stream
from barwarden.streaming.ingest import BarIngest
from barwarden.streaming.monitors import ArrivalMonitor, SilenceMonitor
from barwarden.streaming.updates import UpdateFeed

logger = logging.getLogger(__name__)

OK = 0
EXIT_FAILURE = 1
EXIT_NOT_READY = 3

# The options that override single fields of a profile's parts.
_RULE_OPTIONS = {
    "quality": {
        "move_threshold": (float, "return that fails a ticker, such as 0.5"),
        "completeness_target": (
            float,
            "share of the expected days that a ticker needs",
        ),
        "max_age_hours": (
            float,
            "age at which the notebook profile calls a ticker stale",
        ),
    },
    "cleaning": {
        "outlier_threshold": (float, "return above which a bar is reported"),
        "min_volume": (float, "volume below which a bar is reported"),
    },
    "retry": {
        "attempts": (int, "most requests per ticker"),
        "base_pause": (float, "seconds before the first retry"),
    },
}


@dataclass(frozen=True)
class Invocation:
    """The command line's arguments as the library's objects."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def clock(self) -> Clock:
        """The given time, or else the time at which the command first asks."""
        return Clock.at(self.args.now) if self.args.now else Clock.current()

    @property
    def profile(self) -> Profile:
        """The chosen profile, with the start date, thresholds and retries that are given in place of its own."""
        args = vars(self.args)
        profile = PROFILES[self.args.profile]
        for part, options in _RULE_OPTIONS.items():
            given = {name: args[name] for name in options if args.get(name) is not None}
            profile = replace(
                profile, **{part: replace(getattr(profile, part), **given)}
            )
        return replace(profile, load_start=self.args.start)

    @property
    def warehouse(self) -> Warehouse:
        """The location of the bar table and its reports."""
        return Warehouse(
            self.spark,
            self.args.warehouse,
            self.args.grain,
            self.args.interval,
            self.args.buckets,
        )

    def existing_table(self, schema: StructType | None = None) -> KeyedTable:
        """The bar table, by default with the profile's columns. A mistyped location must not pass for an empty one."""
        table = self.warehouse.bars(schema or self.profile.schema)
        if not table.exists():
            raise FileNotFoundError(
                f"there is no bar table in {self.warehouse.location}"
            )
        return table

    @property
    def universe(self) -> DataFrame:
        """The tickers to load and grade."""
        if self.args.tickers:
            return universe_of(self.spark, self.args.tickers)
        return self.spark.read.schema(UNIVERSE).parquet(self.args.universe)

    @property
    def job(self) -> DailyJob:
        """The daily job on the given files or download function."""
        args = self.args
        if args.download:
            provider = LiveProvider(
                pkgutil.resolve_name(args.download),
                args.concurrency,
                args.requests_per_second,
            )
            source = ProviderSource(provider, args.interval)
        else:
            source = FileSource(args.input, args.format, verify=args.verify_files)
        return DailyJob(
            source,
            self.universe,
            self.warehouse,
            self.clock,
            self.profile,
            adjusted=args.adjusted,
        )


def run(call: Invocation) -> int:
    """Load the universe's bars, grade every ticker and audit the table."""
    return _show_result(call.spark, call.job.run_and_verify())


def start(call: Invocation) -> int:
    """Load everything if the table is empty; otherwise only grade and audit it."""
    return _show_result(call.spark, call.job.start_up())


def fill_gaps(call: Invocation) -> int:
    """Load only the trading sessions for which the table has no close."""
    calendar = ExchangeCalendar()
    if call.args.holidays:
        calendar = ExchangeCalendar.from_holidays(
            call.spark.read.schema(HOLIDAYS).parquet(call.args.holidays)
        )
    recovered, missing = (
        backfill(call.job, calendar)
        .selectExpr("sum(n_recovered)", "sum(n_sessions)")
        .first()
    )
    print(f"{recovered or 0} of {missing or 0} missing sessions recovered.")
    return OK


def catch_up(call: Invocation) -> int:
    """Make one run for each delivery that has not been loaded yet."""
    raw = call.spark.read.schema(RAW_BARS).parquet(call.args.input)
    deliveries = call.spark.read.schema(DELIVERIES).parquet(call.args.deliveries)
    runs = CatchUpJob(raw, call.universe, call.warehouse, call.profile).run(deliveries)
    runs.orderBy("delivery_id").show(truncate=False)
    return OK if runs.where("rows_received IS NULL").isEmpty() else EXIT_FAILURE


def load_folder(call: Invocation) -> int:
    """Load all CSV and JSON-lines files of a landing folder, and quarantine what cannot be read."""
    files = read_folder(call.spark, call.args.input)
    load_drops(files, call.universe, call.warehouse, call.clock, call.profile).groupBy(
        "reason"
    ).count().show()
    return OK


def watch_folder(call: Invocation) -> int:
    """Load the files that have landed in a folder since the last call."""
    watcher = DropWatcher(call.universe, call.warehouse, call.clock, call.profile)
    watcher.watch(call.args.input, call.args.files_per_batch)
    return OK


def ingest(call: Invocation) -> int:
    """Load the Parquet deliveries that have arrived since the last call, and grade every ticker."""
    feed = read_parquet_stream(
        call.spark, call.args.input, RAW_BARS, call.args.files_per_batch
    )
    job = BarIngest(
        call.warehouse, call.clock, call.profile.cleaning if call.args.alerts else None
    )
    _show_quality_report(job.run_and_grade(feed, call.universe, call.profile))
    if call.args.alerts:
        job.alerts.read().orderBy("date", ascending=False).show(truncate=False)
    return OK


def monitor(call: Invocation) -> int:
    """Count what has arrived since the last call, and show the latest arrivals and the tickers that are silent."""
    feed = read_parquet_stream(
        call.spark, call.args.input, RAW_BARS, call.args.files_per_batch
    )
    arrivals = ArrivalMonitor(call.warehouse)
    silences = SilenceMonitor(call.warehouse)
    arrivals.run(feed)
    silences.run(feed)
    arrivals.metrics().orderBy("window_start", ascending=False).show(truncate=False)
    silences.silences(call.clock.now).where("silent_until IS NULL").orderBy(
        "silent_from"
    ).show(truncate=False)
    return OK


def apply_updates(call: Invocation) -> int:
    """Apply the Parquet files of corrections that have arrived since the last call."""
    UpdateFeed(call.warehouse).run(
        read_parquet_stream(
            call.spark, call.args.input, BAR_UPDATES, call.args.files_per_batch
        )
    )
    return OK


def grade(call: Invocation) -> int:
    """Grade every ticker without loading anything."""
    call.existing_table()
    _show_quality_report(
        grade_table(call.warehouse, call.universe, call.clock, call.profile)
    )
    return OK


def audit(call: Invocation) -> int:
    """Audit the bar table. The guide profile only warns of an empty one, or of fewer tickers than the universe has."""
    expected = None
    if call.profile.warn_on_few_tickers:
        expected = (
            call.universe
            if call.args.tickers or call.args.universe
            else universe_of(call.spark, [])
        )
    if call.args.changes_only:
        return _show_audit(
            call.spark, audit_incrementally(call.warehouse, call.clock.as_of, expected)
        )
    return _show_audit(
        call.spark,
        audit_table(
            call.spark, call.warehouse.bars().location, call.clock.as_of, expected
        ),
    )


def repair(call: Invocation) -> int:
    """Quarantine the bars that fail the audit, reload those that the raw bars can mend, and audit again."""
    call.existing_table()
    raw = call.spark.read.schema(RAW_BARS).parquet(call.args.input)
    return _show_audit(call.spark, repair_bars(call.warehouse, raw, call.clock))


def rebase(call: Invocation) -> int:
    """Move the stored history of each ticker that the raw bars restate to its new price basis."""
    call.existing_table()
    raw = call.spark.read.schema(RAW_BARS).parquet(call.args.input)
    factors = rebase_bars(
        call.warehouse, raw, call.clock, call.args.min_dates, call.args.tolerance
    )
    factors.orderBy("ticker").show(truncate=False)
    return OK


def repartition(call: Invocation) -> int:
    """Rewrite the bar table with other periods or another number of ticker buckets."""
    table = call.existing_table()
    repartition_bars(
        call.warehouse, call.clock, call.args.to_grain, call.args.to_buckets
    )
    print(f"The table has {len(table.contents().homes)} partitions.")
    return OK


def runs(call: Invocation) -> int:
    """Show the latest runs with their outcome and the seconds of each stage."""
    trail = call.warehouse.audit_trail.read().orderBy("run_no", ascending=False)
    trail.select(
        "run_no", "job", "started_at", "status", "rows_loaded", "stage_seconds", "error"
    ).show(truncate=False)
    return OK


def publish(call: Invocation) -> int:
    """Publish the bars of the tickers that pass, and print the folder that holds them."""
    bars = call.existing_table().read()
    print(
        publish_trusted(
            bars, call.universe, call.warehouse, call.clock, call.profile.quality
        ).path
    )
    return OK


def browse(call: Invocation) -> int:
    """Show some tickers' bars between two inclusive dates, newest first."""
    first = call.profile.dates(call.clock.as_of).start
    last = call.args.end or call.clock.as_of
    bars = call.existing_table().read(first, last + timedelta(1), call.args.tickers)
    browsing.query_bars(bars, call.args.tickers, first, last).show(
        call.args.rows, truncate=False
    )
    return OK


def latest(call: Invocation) -> int:
    """Show some tickers' newest bars, to spot-check a load."""
    table, n = call.existing_table(), call.args.rows
    warehouse = call.warehouse
    bars = newest_bars(
        table,
        call.universe,
        n,
        call.clock.as_of,
        warehouse.days_per_bar,
        warehouse.audit_counts,
    )
    bars.orderBy("ticker", "recency").show(n * len(call.args.tickers), truncate=False)
    return OK


def backup(call: Invocation) -> int:
    """Back the bar table up as CSV, with the columns of all profiles."""
    snapshots.back_up(call.existing_table(EXTENDED_BARS).read(), call.args.folder)
    return OK


def restore(call: Invocation) -> int:
    """Upsert the newest CSV backup into the bar table."""
    call.warehouse.bars(EXTENDED_BARS).upsert(
        snapshots.restore(call.spark, call.args.folder, EXTENDED_BARS)
    )
    return OK


def register(call: Invocation) -> int:
    """Show the bar table as it is now under a name in Spark's catalog."""
    call.existing_table().register(call.args.name)
    return OK


def obsolete(call: Invocation) -> int:
    """Print the folders that a retention job may delete."""
    for path in call.warehouse.obsolete_folders():
        print(path)
    return OK


def query(call: Invocation) -> int:
    """Run a ready-made query on a folder of input tables."""
    function = pkgutil.resolve_name(f"barwarden.queries.{call.args.name}")
    timing = (
        {"clock": call.clock}
        if call.args.now and "clock" in inspect.signature(function).parameters
        else {}
    )
    result = function(call.spark, call.args.data, **timing)
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        result.show(truncate=False)
    return OK


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser("barwarden", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_universe(sub: argparse.ArgumentParser, required: bool) -> None:
        universe = sub.add_mutually_exclusive_group(required=required)
        universe.add_argument("--universe", help="Parquet table with a ticker column")
        universe.add_argument("--tickers", nargs="+")

    def command(
        handler: Callable[[Invocation], int], needs_universe: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler, interval=DAILY)
        sub.add_argument(
            "--warehouse", required=True, help="folder of the bar table and its reports"
        )
        sub.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the run's time, in UTC unless it has an offset",
        )
        sub.add_argument("--profile", choices=PROFILES, default="shipped")
        sub.add_argument(
            "--start",
            type=date.fromisoformat,
            help="first date, in place of the profile's",
        )
        sub.add_argument(
            "--grain",
            type=Grain,
            choices=Grain,
            default=Grain.MONTH,
            help="periods of a new table",
        )
        sub.add_argument(
            "--buckets",
            type=int,
            default=TICKER_BUCKETS,
            help="ticker buckets of a new table",
        )
        if handler in (
            run,
            start,
            grade,
            publish,
            audit,
            runs,
            browse,
            latest,
            backup,
            restore,
            register,
            repartition,
        ):
            sub.add_argument(
                "--interval",
                choices=INTERVALS,
                help="span of a bar; each has a table of its own",
            )
        if needs_universe:
            add_universe(sub, required=True)
            for name, (parse, meaning) in ChainMap(*_RULE_OPTIONS.values()).items():
                sub.add_argument(
                    f"--{name.replace('_', '-')}", type=parse, help=meaning
                )
        return sub

    gap_filler = command(fill_gaps)
    gap_filler.add_argument(
        "--holidays", help="Parquet table with a holiday_date column"
    )
    for sub in (command(run), command(start), gap_filler):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--input", help="files of raw bars")
        source.add_argument(
            "--download",
            metavar="MODULE:FUNCTION",
            help="function of (ticker, start, end, interval)",
        )
        sub.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        sub.add_argument(
            "--verify-files",
            action="store_true",
            help="decode every input file before loading any",
        )
        sub.add_argument(
            "--adjusted",
            action="store_true",
            help="store prices adjusted for splits and dividends",
        )
        sub.add_argument(
            "--concurrency", type=int, default=8, help="most downloads at a time"
        )
        sub.add_argument("--requests-per-second", type=float)
    sub = command(catch_up)
    sub.add_argument("--input", required=True, help="Parquet table of raw bars")
    sub.add_argument(
        "--deliveries", required=True, help="Parquet table of the runs to make"
    )
    command(load_folder).add_argument("--input", required=True, help="landing folder")
    ingester = command(ingest)
    ingester.add_argument(
        "--alerts", action="store_true", help="also keep the table of extreme moves"
    )
    feeds = (
        command(apply_updates, needs_universe=False),
        command(monitor, needs_universe=False),
    )
    for sub in (command(watch_folder), ingester, *feeds):
        sub.add_argument("--input", required=True, help="landing folder")
        sub.add_argument("--files-per-batch", type=int)
    command(grade)
    command(publish)
    sub = command(audit, needs_universe=False)
    add_universe(sub, required=False)
    sub.add_argument(
        "--changes-only",
        action="store_true",
        help="count only the partitions written since last time",
    )
    sub = command(rebase, needs_universe=False)
    sub.add_argument("--input", required=True, help="Parquet table of raw bars")
    sub.add_argument(
        "--min-dates",
        type=int,
        default=5,
        help="fewest dates on which both sides have a close",
    )
    sub.add_argument(
        "--tolerance",
        type=float,
        default=0.001,
        help="how far a factor may be from 1 and not count",
    )
    sub = command(repartition, needs_universe=False)
    sub.add_argument(
        "--to-grain", type=Grain, choices=Grain, help="periods, in place of the table's"
    )
    sub.add_argument(
        "--to-buckets", type=int, help="ticker buckets, in place of the table's"
    )
    sub = command(latest, needs_universe=False)
    sub.add_argument("--tickers", nargs="+", required=True)
    sub.add_argument("--rows", type=int, default=5, help="bars per ticker")
    command(repair, needs_universe=False).add_argument(
        "--input", required=True, help="Parquet table of raw bars"
    )
    command(runs, needs_universe=False)
    sub = command(browse, needs_universe=False)
    sub.add_argument("--tickers", nargs="+", required=True)
    sub.add_argument(
        "--end", type=date.fromisoformat, help="last date, in place of today"
    )
    sub.add_argument("--rows", type=int, default=30, help="most rows to show")
    for sub in (
        command(backup, needs_universe=False),
        command(restore, needs_universe=False),
    ):
        sub.add_argument("--folder", required=True, help="backup folder")
    command(register, needs_universe=False).add_argument(
        "--name", required=True, help="name of the catalog table"
    )
    command(obsolete, needs_universe=False)
    sub = commands.add_parser("query", help=query.__doc__, description=query.__doc__)
    sub.set_defaults(handler=query)
    sub.add_argument(
        "name", help="module and function, such as calendars.market_wide_gaps"
    )
    sub.add_argument("--data", required=True, help="folder of input tables")
    sub.add_argument(
        "--now", type=datetime.fromisoformat, help="when the tables were exported"
    )
    sub.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, remove its intermediate results, and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barwarden").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with scratch(spark):
            return args.handler(Invocation(spark, args))
    except Exception:
        logger.exception("%s failed", args.handler.__name__)
        return EXIT_FAILURE


def _show_result(spark: SparkSession, result: RunResult) -> int:
    if result.fetch_statuses is not None:
        result.fetch_statuses.groupBy("status").count().show()
    if result.rejects is not None:
        result.rejects.groupBy("whole_file", "reason").count().show()
    if result.quality is not None:
        _show_quality_report(result.quality)
    status = _show_audit(spark, result.audit)
    return status if result.error is None else EXIT_FAILURE


def _show_quality_report(report: DataFrame) -> None:
    n_passed, n_graded = report.selectExpr("count_if(passed)", "count(*)").first()
    print(f"{n_passed} of {n_graded} tickers passed.")
    if n_passed < n_graded:
        report.where("NOT passed").orderBy("ticker").show(truncate=False)


def _show_audit(spark: SparkSession, result: TableAudit) -> int:
    result.report(spark).show(truncate=False)
    print(
        "The table is ready for use."
        if result.passed
        else "The table is not ready for use."
    )
    return OK if result.passed else EXIT_NOT_READY
