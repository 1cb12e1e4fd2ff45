"""Deduplicate bars and report how their duplicates differ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from barwarden.operators.selection import union_by_name, drop_null_keys
from barwarden.schemas import KEY, PRICES, STORED_VALUES

# The highest value takes precedence: the latest delivery, then the earliest arrival within that delivery.
DELIVERY_PRECEDENCE = "struct(delivery_id, ~ingest_seq)"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if field.dataType == DoubleType()
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def split_scan_by_key(scan: DataFrame, n_buckets: int = 3) -> DataFrame:
    """Return all rows of a bar scan, distributing each file split across ``n_buckets`` tasks by key hash.

    Partial aggregation holds every key a task reads in memory, at over ten times its size in Parquet. Hash buckets
    divide that memory while keeping duplicates of a key in one task. Each bucket decodes the split again, so use this
    for columnar files, not for expensive or non-deterministic inputs.
    """
    return union_by_name(
        scan.where(f"pmod(xxhash64({', '.join(KEY)}), {n_buckets:d}) = {bucket}")
        for bucket in range(n_buckets)
    )


def keep_first(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key, adding the key's row count as ``copies``."""
    return _deduplicate_by_key(df, key_cols, "min_by", order_by, "count(*) AS copies")


def keep_last(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key."""
    return _deduplicate_by_key(df, key_cols, "max_by", order_by)


def keep_last_packed(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate like ``keep_last``, but aggregate the non-key columns as a single struct.

    Use this for rows with string columns, where Spark falls back to sort aggregation anyway. It needs only one
    comparison per row but prevents column pruning.
    """
    packed = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(F.max_by(packed, F.expr(order_by)).alias("last"))
        .select(*key_cols, "last.*")
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: str,
    order_by: str,
    *extra_aggs: str,
) -> DataFrame:
    # One aggregate per column keeps the buffer flat, so Spark can use hash aggregation instead of sort aggregation.
    column_aggs = [
        f"{agg_func}(`{name}`, {order_by}) AS `{name}`"
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*map(F.expr, [*column_aggs, *extra_aggs]))


def filter_newer_than_stored(
    df: DataFrame, stored: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``order_cols`` exceed the stored values for their key, or whose key has no stored values."""
    rank_sql = f"struct({', '.join(order_cols)})"
    stored_ranks = stored.where(f"{order_cols[0]} IS NOT NULL").selectExpr(
        *key_cols, f"{rank_sql} AS stored_rank"
    )
    return (
        df.join(stored_ranks, list(key_cols), "left")
        .where(f"({rank_sql} <= stored_rank) IS NOT TRUE")
        .drop("stored_rank")
    )


def deduplicate_by_first_arrival(
    raw: DataFrame, series: Sequence[str] = ("ticker",), order_by: str = "ingest_seq"
) -> DataFrame:
    """Keep the first bar to arrive for each series and date, even if it contains nulls.

    Drops rows with null keys and replaces NaN with null. A series is a ticker, or a ticker within one file or delivery
    when those are cleaned independently.
    """
    return replace_nan_with_null(
        keep_first(drop_null_keys(raw), [*series, "date"], order_by)
    )


def deduplicate_by_latest_delivery(raw: DataFrame) -> DataFrame:
    """Keep each key's first row from its latest delivery, dropping null keys and replacing NaN with null."""
    return replace_nan_with_null(
        keep_last(drop_null_keys(raw), KEY, DELIVERY_PRECEDENCE)
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return the duplicated keys with their counts of deliveries and distinct value combinations."""
    by_delivery = [*KEY, "delivery_id"]
    by_values = [*KEY, *PRICES, "volume"]
    return (
        replace_nan_with_null(drop_null_keys(raw))
        .groupingSets([by_delivery, by_values], *by_values, "delivery_id")
        .agg(
            F.expr("grouping(delivery_id) = 0 AS is_delivery"),
            F.expr("count(*) AS cnt"),
            F.expr("min(ingest_seq) AS first_seq"),
            F.expr("max(ingest_seq) AS last_seq"),
        )
        .groupBy(*KEY)
        .agg(
            F.expr("sum(cnt) FILTER (WHERE is_delivery) AS cnt"),
            F.expr("count_if(is_delivery) AS n_deliveries"),
            F.expr("count_if(NOT is_delivery) AS n_variants"),
            F.expr("min(first_seq) AS first_seq"),
            F.expr("max(last_seq) AS last_seq"),
        )
        .where("cnt > 1")
    )


def build_version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with the deliveries that introduced and superseded each version.

    Redelivering unchanged values does not create a version; reverting to earlier values does.
    """
    by_delivery = "PARTITION BY ticker, date ORDER BY delivery_id"
    values = f"struct({', '.join(STORED_VALUES)})"
    return (
        deduplicate_by_first_arrival(raw, series=("delivery_id", "ticker"))
        .selectExpr(
            "*", f"{values} <=> lag({values}) OVER ({by_delivery}) AS unchanged"
        )
        .where("NOT unchanged")
        .selectExpr(
            *KEY,
            f"CAST(row_number() OVER ({by_delivery}) AS BIGINT) AS version_no",
            *STORED_VALUES,
            "delivery_id AS from_delivery",
            f"lead(delivery_id) OVER ({by_delivery}) AS to_delivery",
        )
    )
