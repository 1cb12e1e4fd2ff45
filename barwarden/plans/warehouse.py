"""Access to the bar table and its supporting tables and reports under a single root location."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwarden.plans.audit_trail import AuditTrail
from barwarden.schemas import BARS, DAILY, REJECTED_RECORDS
from barwarden.storage.folders import Folder
from barwarden.storage.layout import TICKER_BUCKETS, Grain, Layout
from barwarden.storage.lookback import DAYS_PER_SESSION
from barwarden.storage.snapshots import list_obsolete_versions
from barwarden.storage.tables import KeyedTable

_DAYS_PER_BAR = {"5d": 7, "1wk": 7, "1mo": 31, "3mo": 92}


@dataclass(frozen=True)
class Warehouse:
    """A storage location containing ``bars``, ``audit_trail`` and one folder per report type.

    ``grain`` and ``buckets`` set the partitioning only when the bar table is created. Non-daily intervals use separate
    folders, such as ``bars_1wk``, which only ``DailyJob`` loads.
    """

    spark: SparkSession
    location: str
    grain: Grain = Grain.MONTH
    interval: str = DAILY
    buckets: int = TICKER_BUCKETS

    def folder(self, name: str) -> Folder:
        """Return the named warehouse folder, with an interval suffix for non-daily bars."""
        return Folder(self.spark, self.location) / (
            name if self.interval == DAILY else f"{name}_{self.interval}"
        )

    def bars(self, schema: StructType = BARS) -> KeyedTable:
        """Return the bar table with the given schema."""
        return KeyedTable(
            self.spark,
            self.folder("bars").path,
            Layout(schema, grain=self.grain, buckets=self.buckets),
        )

    def quarantined_bars(self, schema: StructType = BARS) -> KeyedTable:
        """Return the table of bars removed by repairs, which holds the most recently removed row per key."""
        return KeyedTable(
            self.spark,
            self.folder("quarantined_bars").path,
            Layout(schema, grain=Grain.YEAR),
        )

    def rejected_records(self) -> KeyedTable:
        """Return the table of unreadable records from bulk files. Reloading an unchanged file adds no rows."""
        layout = Layout(
            REJECTED_RECORDS, ("landed_at", "file_path", "record_digest"), "landed_at"
        )
        return KeyedTable(self.spark, self.folder("rejected_records").path, layout)

    @property
    def days_per_bar(self) -> float:
        """The approximate number of calendar days between a ticker's consecutive bars."""
        return _DAYS_PER_BAR.get(self.interval, DAYS_PER_SESSION)

    @property
    def audit_counts(self) -> Folder:
        """The folder of cached audit counts per ticker and period."""
        return self.folder("audit_counts")

    @property
    def audit_trail(self) -> AuditTrail:
        """The audit log of all job runs."""
        return AuditTrail(self.folder("audit_trail"))

    def history(self, name: str, schema: StructType) -> KeyedTable:
        """Return a per-ticker report's history table, partitioned by run date. ``schema`` must include ``as_of``."""
        return KeyedTable(
            self.spark,
            self.folder(name).path,
            Layout(schema, ("as_of", "ticker"), "as_of", Grain.DAY),
        )

    def keep_report(self, name: str, report: DataFrame, as_of: date) -> DataFrame:
        """Overwrite the ``as_of`` partition of a per-ticker report's history table and return the stored rows."""
        dated_report = report.selectExpr(f"DATE '{as_of}' AS as_of", "*")
        history = self.history(name, dated_report.schema)
        history.replace_periods(dated_report, [as_of.isoformat()])
        return history.read_periods([as_of.isoformat()]).drop("as_of")

    def obsolete_folders(self) -> list[str]:
        """List superseded table and snapshot folders. Only reads started before the last write may still use them."""
        root = Folder(self.spark, self.location)
        obsolete = []
        for (name,) in root.glob("*"):
            table = KeyedTable(self.spark, (root / name).path)
            obsolete += (
                table.obsolete_folders()
                if table.exists()
                else list_obsolete_versions(root / name)
            )
        return obsolete
