"""Read and write queries for the bar table: upserts, upsert previews and backups."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barwarden.clock import Clock
from barwarden.operators import updates
from barwarden.operators.cleaning import select_storage_columns
from barwarden.plans.repartitioning import repartition_bars
from barwarden.profiles import SHIPPED
from barwarden.queries.common import (
    SNAPSHOT_CLOCK,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from barwarden.schemas import BARS, KEY, STORED_VALUES
from barwarden.sources.dataset import Dataset
from barwarden.storage.layout import TICKER_BUCKETS
from barwarden.storage.snapshots import back_up, restore
from barwarden.storage.workspace import new_temp_folder


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bar table and load the stored bars. Calling ``create`` again, as every job does, is idempotent."""
    table = create_empty_warehouse(spark).bars()
    table.create()
    table.upsert(Dataset(spark, data_dir)["stored_bars"])
    table.create()
    return table.read()


def scan_table(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Read the closes and volumes in the daily run's date range using partition pruning."""
    date_range = SHIPPED.dates(clock.as_of)
    table = create_seeded_warehouse(Dataset(spark, data_dir)).bars()
    return table.read(since=date_range.start, before=date_range.end).select(
        *KEY, "close", "volume"
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the untyped updates into the stored bars and return the table."""
    dataset = Dataset(spark, data_dir)
    table = create_seeded_warehouse(dataset).bars()
    table.upsert(updates.get_latest_updates(dataset["bar_updates"]))
    return table.read()


def repartition_table(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Repartition the stored bars from a single bucket into ticker buckets and return the table."""
    warehouse = replace(create_empty_warehouse(spark), buckets=1)
    warehouse.bars().upsert(Dataset(spark, data_dir)["stored_bars"])
    repartition_bars(warehouse, clock, buckets=TICKER_BUCKETS)
    return warehouse.bars().read()


def upsert_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change ``upsert`` would make to each key without writing anything."""
    dataset = Dataset(spark, data_dir)
    return updates.compute_change_set(dataset["bar_updates"], dataset["stored_bars"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the value columns of each update to their storage types."""
    return updates.coerce_numeric(Dataset(spark, data_dir)["bar_updates"]).select(
        "update_id", *STORED_VALUES
    )


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-numeric string in the updates."""
    return updates.build_coercion_report(Dataset(spark, data_dir)["bar_updates"])


def storage_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each update with a valid key onto the storage schema."""
    return select_storage_columns(
        updates.coerce_numeric(
            updates.normalize_update_keys(Dataset(spark, data_dir)["bar_updates"])
        ),
        BARS,
    )


def csv_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the stored bars as CSV and return the rows restored from the backup."""
    backup_path = new_temp_folder(spark, "backup").path
    back_up(Dataset(spark, data_dir)["stored_bars"], backup_path)
    return restore(spark, backup_path)
