"""Incremental loading from a landing directory. Each file is loaded once and its row counts recorded in a ledger."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.functions.text import ticker_from_file_name
from barwarden.operators.deduplication import filter_newer_than_stored
from barwarden.operators.selection import distinct_tickers, union_by_name
from barwarden.plans.drop_load import LANDING_ORDER, landed_bars, parse_and_materialize
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, Profile
from barwarden.schemas import KEY, LONG, STRING, TIMESTAMP, build_schema, extend_schema
from barwarden.sources.drops import get_accepted_bars, get_rejected_lines
from barwarden.sources.landing import read_skipped_files, read_folder_stream
from barwarden.storage.layout import Grain, Layout
from barwarden.storage.tables import KeyedTable
from barwarden.streaming.feeds import process_available_batches

_FILE_SCHEMA = build_schema(file_name=STRING, landed_at=TIMESTAMP)
_LEDGER_LAYOUT = Layout(
    extend_schema(
        _FILE_SCHEMA, build_schema(rows_read=LONG, rows_rejected=LONG, rows_loaded=LONG)
    ),
    key=LANDING_ORDER,
    time_column="landed_at",
    grain=Grain.MONTH,
)
_REJECTS_LAYOUT = replace(
    _LEDGER_LAYOUT,
    schema=extend_schema(
        _FILE_SCHEMA, build_schema(line_no=LONG, reason=STRING, line_text=STRING)
    ),
    key=(*LANDING_ORDER, "line_no"),
)


@dataclass(frozen=True)
class DropWatcher:
    """Loads a stream of landed files into the warehouse's bar table, recording the source file of each row."""

    universe: DataFrame
    warehouse: Warehouse
    clock: Clock
    profile: Profile = SHIPPED

    def run(self, files_df: DataFrame) -> None:
        """Load the files that have landed since the last run."""
        self._table.create()
        process_available_batches(
            files_df, self.warehouse.folder("checkpoints") / "landing", self.apply
        )

    def watch(self, path: str, files_per_batch: int | None = None) -> None:
        """Stream new files from ``path``, then load any that the file source skips and that are not in the ledger."""
        spark = self.warehouse.spark
        self.run(read_folder_stream(spark, path, files_per_batch))
        skipped_df = read_skipped_files(spark, path, known=self._ledger.read())
        if not skipped_df.isEmpty():
            self.apply(skipped_df)

    def apply(self, files_df: DataFrame) -> None:
        """Load one batch of files. A file discovered late does not overwrite rows from one that landed after it."""
        lines_df = parse_and_materialize(files_df)
        self._rejects.upsert(lines_df.where("reason IS NOT NULL"))
        bars_df = landed_bars(lines_df, self.universe, self.clock, self.profile)
        stored_df = self._table.read_partitions_of(get_accepted_bars(lines_df))
        self._table.upsert(
            filter_newer_than_stored(bars_df, stored_df, KEY, LANDING_ORDER)
        )
        self._ledger.upsert(self._contributions(files_df, lines_df))

    def ledger(self) -> DataFrame:
        """Return per-file counts of rows read, rejected, loaded and not yet superseded by a later file."""
        current_counts_df = (
            self._table.read()
            .groupBy(*LANDING_ORDER)
            .agg(F.expr("count(*) AS rows_current"))
        )
        return (
            self._ledger.read()
            .join(current_counts_df, _FILE_SCHEMA.names, "left")
            .fillna(0)
        )

    def rejects(self) -> DataFrame:
        """Return all files and lines rejected so far, with the rejection reason."""
        return get_rejected_lines(self._rejects.read())

    def _contributions(self, files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        date_range = self.profile.dates(self.clock.as_of)
        is_loadable = f"was_read AND date >= DATE '{date_range.start}' AND date < DATE '{date_range.end}'"
        line_status_df = lines_df.selectExpr(
            *LANDING_ORDER, "date", "reason IS NULL AS was_read"
        )
        return (
            union_by_name([files_df.select(*LANDING_ORDER), line_status_df])
            .groupBy(*LANDING_ORDER, ticker_from_file_name("file_name").alias("ticker"))
            .agg(
                F.expr("count_if(was_read) AS rows_read"),
                F.expr("count_if(NOT was_read) AS rows_rejected"),
                F.expr(f"count(DISTINCT IF({is_loadable}, date, NULL)) AS n_dates"),
            )
            .join(
                distinct_tickers(self.universe).selectExpr(
                    "ticker", "true AS is_wanted"
                ),
                "ticker",
                "left",
            )
            .selectExpr("*", "IF(is_wanted, n_dates, 0) AS rows_loaded")
        )

    @property
    def _table(self) -> KeyedTable:
        return self.warehouse.bars(extend_schema(self.profile.schema, _FILE_SCHEMA))

    @property
    def _ledger(self) -> KeyedTable:
        return KeyedTable(
            self.warehouse.spark,
            self.warehouse.folder("file_ledger").path,
            _LEDGER_LAYOUT,
        )

    @property
    def _rejects(self) -> KeyedTable:
        return KeyedTable(
            self.warehouse.spark,
            self.warehouse.folder("rejected_lines").path,
            _REJECTS_LAYOUT,
        )
