"""Snapshot outputs that each run fully replaces: publications, quarantines and CSV backups."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwarden.schemas import BARS
from barwarden.storage.folders import StagedVersion, Folder, get_latest_version

# RFC 4180 CSV, configured so that whitespace, line breaks and microseconds round-trip losslessly.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Snapshot:
    """A dataset read from its latest published version. After a failed write, the previous version remains current."""

    root: Folder
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame) -> None:
        """Replace the snapshot by publishing ``df`` as a new version."""
        staged = StagedVersion(self.root, get_latest_version(self.root))
        df.select(*self.schema.names).write.options(**self.options).save(
            staged.folder.path, self.file_format
        )
        staged.publish()

    def current_path(self) -> str:
        """Return the path of the current version's data files, which can be read without this library."""
        version = get_latest_version(self.root)
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root.path}")
        return (self.root / version).path

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self.root.spark.read.load(
            self.current_path(), self.file_format, self.schema, **self.options
        )


def list_obsolete_versions(root: Folder) -> list[str]:
    """Return the paths of snapshot versions superseded by the latest published version."""
    latest_version = get_latest_version(root)
    return [
        (root / version).path
        for (version,) in root.glob("v*")
        if latest_version and version < latest_version
    ]


def back_up(bars_df: DataFrame, backup_path: str) -> None:
    """Write ``bars_df`` as CSV files with headers to a new version of the backup folder."""
    Snapshot(
        Folder(bars_df.sparkSession, backup_path),
        bars_df.schema,
        "csv",
        _LOSSLESS_CSV_OPTIONS,
    ).write(bars_df)


def restore(
    spark: SparkSession, backup_path: str, schema: StructType = BARS
) -> DataFrame:
    """Read the bars from the latest complete backup. A corrupt file fails the read instead of producing nulls."""
    restored_df = Snapshot(
        Folder(spark, backup_path), schema, "csv", _LOSSLESS_CSV_OPTIONS
    ).read()
    # The CSV reader converts empty strings to null. Stored tickers are never null, so a null was an empty string.
    return restored_df.fillna({"ticker": ""})
