"""Streaming job queries that replay the dataset's tables. Each job stops and resumes between input batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.operators.selection import union_by_name
from barwarden.profiles import SHIPPED, CleaningRules
from barwarden.queries.common import (
    SNAPSHOT_CLOCK,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from barwarden.sources.dataset import Dataset
from barwarden.streaming.drops import DropWatcher
from barwarden.streaming.feeds import stream_archive, replay
from barwarden.streaming.ingest import BarIngest
from barwarden.streaming.monitors import ArrivalMonitor, SilenceMonitor
from barwarden.streaming.updates import UpdateFeed


def _run_ingest(
    dataset: Dataset, clock: Clock, alert_rules: CleaningRules | None = None
) -> BarIngest:
    ingest = BarIngest(create_empty_warehouse(dataset.spark), clock, alert_rules)
    replay(dataset["raw_bars"], "delivery_id", ingest.run)
    return ingest


def stream_ingest(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Stream the deliveries into a new table, forward-filling across deliveries, and return the table."""
    return _run_ingest(Dataset(spark, data_dir), clock).warehouse.bars().read()


def stream_late_corrections(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Stream the deliveries and return the closes corrected by later deliveries."""
    return _run_ingest(Dataset(spark, data_dir), clock).corrected_closes()


def stream_move_alerts(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Stream the deliveries, raising and retracting alerts on extreme price moves, and return the active alerts."""
    return _run_ingest(Dataset(spark, data_dir), clock, SHIPPED.cleaning).alerts.read()


def stream_quality(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the quality reports after streaming the deliveries and after a next-day run with no new data."""
    dataset = Dataset(spark, data_dir)
    initial_ingest = BarIngest(create_empty_warehouse(spark), clock)
    feed = stream_archive(dataset["raw_bars"], "delivery_id")
    return union_by_name(
        ingest.run_and_grade(feed, dataset["universe"]).select(
            F.lit(ingest.clock.as_of).alias("as_of"), "*"
        )
        for ingest in (
            initial_ingest,
            replace(initial_ingest, clock=clock.days_later(1)),
        )
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order updates into the stored bars and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    replay(dataset["bar_updates"], "update_id", UpdateFeed(warehouse).run)
    return warehouse.bars().read()


def stream_drop_folder(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Stream the drop folder files into a new table and return the row counts per file."""
    dataset = Dataset(spark, data_dir)
    watcher = DropWatcher(dataset["universe"], create_empty_warehouse(spark), clock)
    replay(dataset["drop_files"], "file_name", watcher.run)
    return watcher.ledger().drop("rows_rejected")


def stream_arrival_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return arrival metrics per ten-minute window."""
    monitor = ArrivalMonitor(create_empty_warehouse(spark))
    replay(Dataset(spark, data_dir)["raw_bars"], "delivery_id", monitor.run)
    return monitor.metrics()


def stream_feed_silences(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Stream the deliveries and return each ticker's arrival gaps longer than 72 hours."""
    monitor = SilenceMonitor(create_empty_warehouse(spark))
    replay(Dataset(spark, data_dir)["raw_bars"], "delivery_id", monitor.run)
    return monitor.silences(clock.now)
