"""Helpers for building small test DataFrames and collecting them as Python values."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwarden.clock import Clock
from barwarden.operators.selection import universe_of
from barwarden.schemas import BARS, RAW_BARS
from barwarden.storage.layout import Partition
from barwarden.storage.tables import KeyedTable

CLOCK = Clock.at(datetime(2024, 3, 11, 20, 30))
FRIDAY = date(2024, 3, 8)


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BARS
) -> DataFrame:
    """Build a DataFrame from dicts. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw bars ingested in the given order. ``delivery_id`` defaults to 1."""
    raw_rows = (
        {"ingest_seq": seq, "delivery_id": 1, "received_at": CLOCK.now, **row}
        for seq, row in enumerate(rows)
    )
    return make_df(spark, raw_rows, RAW_BARS)


def weekdays(count: int, end_date: date = FRIDAY) -> list[date]:
    """Return the last ``count`` weekdays on or before ``end_date``."""
    return np.busday_offset(end_date, np.arange(1 - count, 1), roll="backward").tolist()


def history(
    ticker: str,
    closes: Sequence[float | None],
    end_date: date = FRIDAY,
    **overrides: object
) -> list[dict]:
    """Build one bar per close price on consecutive weekdays up to ``end_date``."""
    days = weekdays(len(closes), end_date)
    return [
        {"ticker": ticker, "date": day, "close": close, "volume": 1000, **overrides}
        for day, close in zip(days, closes, strict=True)
    ]


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("ticker", "date")
) -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(*order_by).collect()]


def collect_by_ticker(df: DataFrame) -> dict:
    """Collect a per-ticker report into a dict keyed by ticker."""
    return {row.ticker: row for row in df.collect()}


def get_bucket(table: KeyedTable, ticker: str) -> int:
    """Return the table bucket that the ticker maps to."""
    (bucket,) = table.contents().layout.buckets_of(universe_of(table.spark, [ticker]))
    return bucket


def last_written_partitions(table: KeyedTable) -> list[Partition]:
    """Return the partitions produced by the table's latest write."""
    contents = table.contents()
    return sorted(
        partition
        for partition, version in contents.homes.items()
        if version == contents.version
    )


def corrupt_partitions(table: KeyedTable, partitions: Iterable[Partition]) -> None:
    """Simulate corruption by overwriting the partitions' Parquet files, so that any read of them fails."""
    contents = table.contents()
    files = [
        path
        for partition in partitions
        for path in Path(contents.folder(partition).path).glob("*.parquet")
    ]
    assert files
    for path in files:
        path.write_text("not parquet")
