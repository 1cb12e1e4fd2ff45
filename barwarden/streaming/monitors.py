"""Feed monitors for row volume, data quality and ticker inactivity."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.functions.dates import hours_between, previous_business_day, utc_literal
from barwarden.operators.selection import union_by_name
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import LONG, STRING, TIMESTAMP, build_schema
from barwarden.storage.layout import Grain, Layout
from barwarden.storage.tables import KeyedTable
from barwarden.streaming.feeds import process_available_batches

_METRICS_LAYOUT = Layout(
    build_schema(
        window_start=TIMESTAMP,
        n_rows=LONG,
        null_keys=LONG,
        missing_closes=LONG,
        old_bars=LONG,
        future_bars=LONG,
    ),
    key=("window_start",),
    time_column="window_start",
    grain=Grain.MONTH,
)
_ACTIVITY_LAYOUT = Layout(
    build_schema(
        ticker=STRING, slot=TIMESTAMP, first_arrival=TIMESTAMP, last_arrival=TIMESTAMP
    ),
    key=("ticker", "slot"),
    time_column="slot",
    grain=Grain.DAY,
)


@dataclass(frozen=True)
class ArrivalMonitor:
    """Counts incoming rows per ``received_at`` window. Spark's state store holds one small row per window."""

    warehouse: Warehouse
    window_minutes: int = 10

    def run(self, stream_df: DataFrame) -> None:
        """Aggregate the rows received since the last run and upsert the windows that changed."""
        received_date = F.expr("CAST(received_at AS DATE)")
        counts_df = stream_df.groupBy(
            F.window("received_at", f"{self.window_minutes:d} minutes")
        ).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(ticker IS NULL OR date IS NULL) AS null_keys"),
            F.expr("count_if(close IS NULL OR isnan(close)) AS missing_closes"),
            F.count_if(F.col("date") < previous_business_day(received_date)).alias(
                "old_bars"
            ),
            F.count_if(F.col("date") > received_date).alias("future_bars"),
        )
        checkpoint = self.warehouse.folder("checkpoints") / self._name
        process_available_batches(
            counts_df.selectExpr("*", "window.start AS window_start"),
            checkpoint,
            self._table.upsert,
            "update",
        )

    def metrics(self) -> DataFrame:
        """Return per-window counts of rows, null keys, missing closes, late bars and future-dated bars.

        A bar is late if it is dated before the business day preceding its arrival.
        """
        return self._table.read()

    @property
    def _name(self) -> str:
        return f"arrivals_per_{self.window_minutes}_minutes"

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.warehouse.spark,
            self.warehouse.folder(self._name).path,
            _METRICS_LAYOUT,
        )


@dataclass(frozen=True)
class SilenceMonitor:
    """Detects gaps longer than ``max_hours`` in which no rows arrived for a ticker.

    Arrivals are grouped into tumbling windows (slots) of that length. Such a gap cannot fit inside one window, so only
    a ticker's first and last arrival per window are stored, regardless of its row volume.
    """

    warehouse: Warehouse
    max_hours: int = 72

    def run(self, stream_df: DataFrame) -> None:
        """Record ticker activity for the rows received since the last run."""
        process_available_batches(
            stream_df, self.warehouse.folder("checkpoints") / self._name, self.apply
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the affected windows."""
        arrivals_df = batch_df.where("ticker IS NOT NULL").selectExpr(
            "ticker",
            f"window(received_at, '{self.max_hours:d} hours').start AS slot",
            "received_at AS first_arrival",
            "received_at AS last_arrival",
        )
        activity_df = (
            union_by_name([self._table.read_partitions_of(arrivals_df), arrivals_df])
            .groupBy("ticker", "slot")
            .agg(
                F.expr("min(first_arrival) AS first_arrival"),
                F.expr("max(last_arrival) AS last_arrival"),
            )
        )
        self._table.replace_periods(activity_df)

    def silences(self, now: datetime) -> DataFrame:
        """Return all gaps so far. An ongoing gap has a null ``silent_until`` and is measured up to ``now``."""
        gap_hours = hours_between(
            F.col("silent_from"), F.coalesce("silent_until", utc_literal(now))
        )
        return (
            self._table.read()
            .selectExpr(
                "ticker",
                "last_arrival AS silent_from",
                "lead(first_arrival) OVER (PARTITION BY ticker ORDER BY slot) AS silent_until",
            )
            .withColumn("silent_hours", gap_hours)
            .where(f"silent_hours > {self.max_hours:d}")
        )

    @property
    def _name(self) -> str:
        return f"activity_per_{self.max_hours}_hours"

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.warehouse.spark,
            self.warehouse.folder(self._name).path,
            _ACTIVITY_LAYOUT,
        )
