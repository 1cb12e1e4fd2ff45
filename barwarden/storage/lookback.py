"""Read the latest bars for each ticker without scanning the full history.

The first scan covers the periods needed for an active ticker. For tickers that still have too few bars, the lookback
window doubles and only their buckets are scanned. This repeats until half of the periods are covered, at which point
the rest are read at once. Every iteration except the last runs one small job.

A new, delisted or unknown ticker can lack bars until the final scan. When audit counts are available, they identify the
older partitions containing the missing bars, so only those and the partitions written since the audit are scanned.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.selection import (
    distinct_tickers,
    filter_to_universe,
    get_latest_bars,
    union_by_name,
)
from barwarden.storage.counts import open_bar_counts, find_latest_bar_partitions
from barwarden.storage.folders import Folder
from barwarden.storage.tables import KeyedTable
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

# Calendar days per daily bar, allowing for holidays and a few gaps.
DAYS_PER_SESSION = 1.5


def newest_bars(
    table: KeyedTable,
    tickers_df: DataFrame,
    n_bars: int,
    as_of: date,
    days_per_bar: float = DAYS_PER_SESSION,
    counts: Folder | None = None,
) -> DataFrame:
    """Return the latest ``n_bars`` stored bars per ticker with their ``recency``, including any after ``as_of``."""
    lookback_df = read_lookback_bars(
        table, tickers_df, n_bars, as_of, days_per_bar, counts=counts
    )
    return get_latest_bars(lookback_df, n_bars).join(
        distinct_tickers(tickers_df), "ticker"
    )


def read_lookback_bars(
    table: KeyedTable,
    tickers_df: DataFrame,
    n_bars: int,
    as_of: date,
    days_per_bar: float = DAYS_PER_SESSION,
    before: date | None = None,
    counts: Folder | None = None,
) -> DataFrame:
    """Return a superset of each ticker's latest ``n_bars`` bars (or all, if it has fewer) dated before ``before``.

    ``as_of`` and ``days_per_bar`` are hints for the initial lookback window and only affect the number of scans.
    The first scan is not filtered by ticker, so the caller can reduce it to the latest rows before any shuffle.
    ``counts`` is the audit counts folder, which may be missing or stale and is never modified.
    """
    state = table.contents()
    remaining_df, buckets = distinct_tickers(tickers_df).withColumn(
        "missing", F.lit(n_bars)
    ), state.layout.buckets_of(tickers_df)
    unscanned, scanned_dfs = set(state.partitions(before=before, buckets=buckets)), []
    lookback_days = max(n_bars * days_per_bar, 1)
    scanned_periods = set()
    while unscanned:
        start_date = (
            as_of - timedelta(lookback_days)
            if lookback_days < as_of.toordinal()
            else None
        )
        to_scan, lookback_days = (
            unscanned.intersection(state.partitions(start_date)),
            2 * lookback_days,
        )
        if not to_scan:
            continue
        scanned_periods |= {partition.period for partition in to_scan}
        if scanned_dfs and len(
            {partition.period for partition in unscanned - to_scan}
        ) <= len(scanned_periods):
            to_scan = unscanned
        bars_df = state.scan(sorted(to_scan))
        bars_df = (
            bars_df if before is None else bars_df.where(f"date < DATE '{before}'")
        )
        scanned_dfs.append(
            filter_to_universe(bars_df, remaining_df) if scanned_dfs else bars_df
        )
        if unscanned := unscanned - to_scan:
            metrics = WriteMetrics(buckets=F.collect_set(state.layout.bucket()))
            remaining_df = materialise(
                metrics.watching(_get_remaining_counts(remaining_df, scanned_dfs[-1])),
                "short-tickers",
            )
            buckets = set(metrics.figures()["buckets"])
            unscanned = {
                partition for partition in unscanned if partition.bucket in buckets
            }
        if unscanned and counts is not None and len(scanned_dfs) == 1:
            counts_state, unchanged_partitions = open_bar_counts(
                state, counts
            ).up_to_date()
            if audited := unscanned & unchanged_partitions:
                unscanned -= audited - find_latest_bar_partitions(
                    counts_state, audited, remaining_df
                )
                lookback_days = math.inf if unscanned <= audited else lookback_days
    return union_by_name(scanned_dfs) if scanned_dfs else state.scan([])


def _get_remaining_counts(remaining_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    counts_df = remaining_df.join(bars_df.groupBy("ticker").count(), "ticker", "left")
    return counts_df.selectExpr(
        "ticker", "missing - coalesce(count, 0) AS missing"
    ).where("missing > 0")
