"""Incremental load state: one summary row per stored ticker, used to avoid scanning old partitions."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barwarden.schemas import DATE, DOUBLE, PRICES, STRING, build_schema
from barwarden.storage.derived import SourceChange, DerivedTable
from barwarden.storage.folders import Folder
from barwarden.storage.layout import Layout
from barwarden.storage.tables import KeyedTable

FILLED_FLAGS = {price: f"{price}_filled" for price in PRICES}

_LAST_BAR_SCHEMA = build_schema(date=DATE, **dict.fromkeys(PRICES, DOUBLE))
_PERIODS_TYPE = ArrayType(DATE)
_SUMMARIES_LAYOUT = Layout(
    build_schema(
        ticker=STRING,
        last=_LAST_BAR_SCHEMA,
        periods=_PERIODS_TYPE,
        anchors=_PERIODS_TYPE,
    ),
    ("ticker",),
    None,
)


@dataclass(frozen=True)
class TickerSummaries:
    """Tracks each ticker's ``last`` date and prices and the ``periods`` with bars, bucketed like the source table.

    ``anchors`` are the periods in which every price column has at least one observed (not filled) value, so no fill
    propagates across them.

    The summaries are derived from the table because Spark's state store sees only the stream and would miss other
    jobs' writes. If the last bar's entire period is deleted, ``last`` is null until the ticker's latest period is
    next written.
    """

    table: KeyedTable
    folder: Folder

    def read(self, buckets: Collection[int]) -> DataFrame:
        """Refresh and return the summaries for the given buckets."""
        return self.refresh(buckets).read(buckets)

    def refresh(self, buckets: Collection[int]) -> DerivedTable:
        """Process partitions rewritten since the last refresh. Only the given buckets are read or written."""
        summaries = DerivedTable(self.table.contents(), self.folder, _SUMMARIES_LAYOUT)
        summaries.refresh(
            lambda change: _update_summaries(change, summaries.source.layout), buckets
        )
        return summaries


def _update_summaries(change: SourceChange, layout: Layout) -> DataFrame:
    """Merge the existing summaries of unchanged periods with new aggregates of the rewritten periods."""
    last_prices_sql = ", ".join(f"max_by({price}, date) AS {price}" for price in PRICES)
    period = layout.grain.starts(F.col("date"))
    rewritten = _rewritten_periods(change, layout)
    observed_exprs = (
        f"bool_or({price} IS NOT NULL AND {flag} IS NOT TRUE)"
        for price, flag in FILLED_FLAGS.items()
    )
    # Spark sorts the input to collect_list, so reduce the bars with a hash aggregation first.
    per_period_df = change.rows.groupBy("ticker", period.alias("period")).agg(
        F.expr(f"struct(max(date) AS date, {last_prices_sql}) AS last"),
        F.expr(f"{' AND '.join(observed_exprs)} AS is_anchor"),
    )
    updates_df = per_period_df.groupBy("ticker").agg(
        F.expr("max_by(last, period) AS fresh_last"),
        F.expr("collect_list(period) AS fresh"),
        F.expr("collect_list(IF(is_anchor, period, NULL)) AS fresh_anchors"),
    )
    existing_df = change.outdated.withColumns(
        {
            "kept": F.array_except("periods", rewritten),
            "anchors": F.array_except("anchors", rewritten),
        }
    )
    anchors_sql = "sort_array(concat(coalesce(anchors, array()), coalesce(fresh_anchors, array())))"
    last_bar_sql = """CASE WHEN array_max(fresh) = array_max(merged) THEN fresh_last
                   WHEN array_max(periods) = array_max(merged) THEN last END"""
    return (
        existing_df.join(updates_df, "ticker", "full")
        .selectExpr(
            "*",
            "sort_array(concat(coalesce(kept, array()), coalesce(fresh, array()))) AS merged",
        )
        .where("size(merged) > 0")
        .selectExpr(
            "ticker",
            f"{last_bar_sql} AS last",
            "merged AS periods",
            f"{anchors_sql} AS anchors",
        )
    )


def _rewritten_periods(change: SourceChange, layout: Layout) -> Column:
    periods_by_bucket = [[] for _ in range(layout.buckets)]
    for period, bucket in change.partitions:
        periods_by_bucket[bucket].append(period)
    return F.get(
        F.from_json(F.lit(json.dumps(periods_by_bucket)), "array<array<date>>"),
        layout.bucket(),
    )
