"""A folder of input tables, each stored as ``<name>.parquet`` and read with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barwarden import schemas

TABLE_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "stored_bars": schemas.BARS,
    "universe": schemas.UNIVERSE,
    "bar_updates": schemas.BAR_UPDATES,
    "drop_files": schemas.DROP_FILES,
    "provider_replies": schemas.PROVIDER_REPLIES,
    "browse_requests": schemas.BROWSE_REQUESTS,
    "move_reviews": schemas.MOVE_REVIEWS,
    "deliveries": schemas.DELIVERIES,
    "holidays": schemas.HOLIDAYS,
}


@dataclass(frozen=True)
class Dataset:
    """Input tables accessed by name: ``Dataset(spark, folder)["raw_bars"]`` returns that table as a DataFrame."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
