"""Streaming upserts of bar corrections. The latest update is kept even when updates arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barwarden.operators.deduplication import filter_newer_than_stored
from barwarden.operators.updates import normalize_update_keys, get_latest_updates
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import BARS, KEY, LONG, build_schema, extend_schema
from barwarden.streaming.feeds import process_available_batches

UPDATED_BARS = extend_schema(BARS, build_schema(update_id=LONG))


@dataclass(frozen=True)
class UpdateFeed:
    """Upserts untyped updates into the warehouse's bar table, which stores the ``update_id`` that wrote each row."""

    warehouse: Warehouse

    def run(self, stream_df: DataFrame) -> None:
        """Apply the updates received since the last run."""
        self.warehouse.bars(UPDATED_BARS).create()
        process_available_batches(
            stream_df, self.warehouse.folder("checkpoints") / "updates", self.apply
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch. A stored row with no ``update_id`` is treated as older than any update."""
        table = self.warehouse.bars(UPDATED_BARS)
        stored_df = table.read_partitions_of(normalize_update_keys(batch_df))
        table.upsert(
            filter_newer_than_stored(
                get_latest_updates(batch_df), stored_df, KEY, ["update_id"]
            )
        )
