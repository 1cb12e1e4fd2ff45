"""Audit counts per ticker and period, also used to locate the partitions that contain a ticker's bars."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from barwarden.schemas import DATE, LONG, STRING, build_schema
from barwarden.storage.derived import DerivedTable
from barwarden.storage.folders import Folder
from barwarden.storage.layout import Layout, Partition
from barwarden.storage.tables import TableState

_PERIOD_COUNTS_LAYOUT = Layout(
    build_schema(
        ticker=STRING,
        period_start=DATE,
        n_rows=LONG,
        non_positive_closes=LONG,
        duplicate_keys=LONG,
    ),
    key=("ticker", "period_start"),
    time_column="period_start",
)


def open_bar_counts(bars_state: TableState, folder: Folder) -> DerivedTable:
    """Open the counts table derived from ``bars_state`` and stored in ``folder``."""
    return DerivedTable(bars_state, folder, _PERIOD_COUNTS_LAYOUT)


def find_latest_bar_partitions(
    counts: TableState, candidates: Collection[Partition], remaining_df: DataFrame
) -> set[Partition]:
    """Return the partitions with the latest ``missing`` bars in ``candidates`` for each ticker in ``remaining_df``."""
    newer_count_expr = "sum(n_rows) OVER (PARTITION BY ticker ORDER BY period_start DESC ROWS UNBOUNDED PRECEDING) - n_rows"
    periods_df = (
        counts.scan(sorted(candidates))
        .join(remaining_df, "ticker")
        .selectExpr("*", f"{newer_count_expr} AS n_newer")
    )
    return set(counts.layout.partitions_of(periods_df.where("n_newer < missing")))
