"""Recovery drill that injects a failure partway through a load's writes and then retries the load.

Whether a partial write stays invisible to readers depends on the file system and Spark's output committer. The drill
tests this on the warehouse's actual storage.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barwarden.plans.daily import DailyJob
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import BARS
from barwarden.storage.folders import Folder
from barwarden.storage.layout import Layout
from barwarden.storage.tables import KeyedTable


class InjectedFailure(RuntimeError):
    """Raised by the recovery drill to simulate a write failure."""


def run_recovery_drill(job: DailyJob) -> None:
    """Fail the job's load after data files are written, then retry it without cleanup.

    The audit trail records one failed and one successful run, and the final table matches an uninterrupted load.
    """
    try:
        replace(job, warehouse=_FailingWarehouse(**vars(job.warehouse))).load()
    except InjectedFailure:
        job.load()


class _FailingTable(KeyedTable):
    """Table that fails after writing the new rows and before copying over the existing rows."""

    def write_files(self, df: DataFrame, folder: Folder, layout: Layout) -> None:
        super().write_files(df, folder, layout)
        raise InjectedFailure(
            f"the recovery drill stopped the load after its first write into {folder.path}"
        )


class _FailingWarehouse(Warehouse):
    def bars(self, schema: StructType = BARS) -> KeyedTable:
        table = super().bars(schema)
        return _FailingTable(table.spark, table.location, table.layout)
