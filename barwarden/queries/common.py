"""Snapshot clock and warehouse helpers shared by the built-in queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from barwarden.clock import Clock
from barwarden.plans.warehouse import Warehouse
from barwarden.sources.dataset import Dataset
from barwarden.storage.layout import Grain
from barwarden.storage.workspace import new_temp_folder

# Assumed export time of the input dataset: 16:30 New York time.
SNAPSHOT_CLOCK = Clock.at(datetime(2024, 3, 11, 20, 30))
# These queries write years of history at once and touch every partition, so fewer, coarser partitions work better.
_GRAIN = Grain.YEAR


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared temporary directory."""
    return Warehouse(spark, new_temp_folder(spark, "warehouse").path, _GRAIN)


def create_seeded_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse and seed its bar table with the dataset's stored bars."""
    warehouse = create_empty_warehouse(dataset.spark)
    warehouse.bars().upsert_histories(dataset["stored_bars"])
    return warehouse
