"""Filter bars by universe, date and recency."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.clock import DateRange
from barwarden.schemas import UNIVERSE
from barwarden.session import literal_frame

OLDEST_FIRST = "PARTITION BY ticker ORDER BY date"
NEWEST_FIRST = "PARTITION BY ticker ORDER BY date DESC"


def universe_of(spark: SparkSession, tickers: Iterable[str]) -> DataFrame:
    """Create a universe DataFrame from a short list of tickers."""
    return literal_frame(spark, [{"ticker": ticker} for ticker in tickers], UNIVERSE)


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in ``df``. Comparison is case- and whitespace-sensitive."""
    return df.where("ticker IS NOT NULL").select("ticker").distinct()


def filter_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``universe``."""
    return bars.join(universe, "ticker", "left_semi")


def filter_to_date_range(bars: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep rows within ``date_range`` (start inclusive, end exclusive)."""
    return bars.where(
        f"date >= DATE '{date_range.start}' AND date < DATE '{date_range.end}'"
    )


def drop_null_keys(bars: DataFrame) -> DataFrame:
    """Drop rows with a null ticker or date."""
    return bars.where("ticker IS NOT NULL AND date IS NOT NULL")


def with_row_number(bars: DataFrame) -> DataFrame:
    """Add ``row_no``: the zero-based row number per ticker, ordered by date."""
    return bars.selectExpr("*", f"row_number() OVER ({OLDEST_FIRST}) - 1L AS row_no")


def with_recency(bars: DataFrame) -> DataFrame:
    """Add ``recency``: 1 for a ticker's latest bar, 2 for the one before, and so on."""
    return bars.selectExpr("*", f"row_number() OVER ({NEWEST_FIRST}) AS recency")


def get_latest_bars(bars: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` bars per ticker with their ``recency``. Spark also applies the limit before the shuffle."""
    return (
        with_recency(bars)
        .where(f"recency <= {n:d}")
        .withColumn("recency", F.expr("CAST(recency AS BIGINT)"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with ``union_by_name``, prepending a column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
