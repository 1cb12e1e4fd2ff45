"""Queries for browsing stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barwarden.operators import browsing, selection
from barwarden.sources.dataset import Dataset


def browse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars matching each browse request, numbered by ticker and descending date."""
    dataset = Dataset(spark, data_dir)
    return browsing.query_bars_batch(dataset["stored_bars"], dataset["browse_requests"])


def latest_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the latest ``n`` stored bars per ticker, for spot-checking a load."""
    return selection.get_latest_bars(Dataset(spark, data_dir)["stored_bars"], n)


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 closes per universe ticker, oldest first, for a price chart."""
    dataset = Dataset(spark, data_dir)
    return browsing.price_series(dataset["stored_bars"], dataset["universe"])
