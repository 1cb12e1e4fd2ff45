"""Table-level integrity checks and queries for the bars that violate them."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.operators.deduplication import replace_nan_with_null
from barwarden.schemas import KEY


@dataclass(frozen=True)
class TableCounts:
    """The result row of ``compute_table_counts``."""

    table_rows: int
    table_tickers: int
    future_dates: int
    non_positive_closes: int
    duplicate_keys: int


def _is_future(as_of: date) -> Column:
    return F.expr(f"date > DATE '{as_of}'")


def _is_non_positive() -> Column:
    return F.expr("close <= 0")


def _count_per_key(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*KEY).agg(
        F.expr("count(*) AS copies"),
        F.count_if(_is_non_positive()).alias("non_positive"),
    )


def compute_table_counts(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute all audit counts in a single scan and return them as one row."""
    totals = _count_per_key(bars).agg(
        F.sum("copies"),
        F.count_distinct("ticker"),
        F.sum(F.when(_is_future(as_of), F.col("copies"))),
        F.sum("non_positive"),
        F.expr("count_if(copies > 1)"),
    )
    return totals.toDF(*(field.name for field in fields(TableCounts))).fillna(0)


def compute_period_counts(bars: DataFrame, period_start: Column) -> DataFrame:
    """Compute the counts that are independent of the audit date, per ticker and period. Keys never span periods."""
    return (
        _count_per_key(bars)
        .groupBy("ticker", period_start.alias("period_start"))
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(non_positive) AS non_positive_closes"),
            F.expr("count_if(copies > 1) AS duplicate_keys"),
        )
    )


def merge_period_counts(
    period_counts: DataFrame, recent_bars: DataFrame, as_of: date
) -> DataFrame:
    """Roll up ``compute_period_counts`` output into the totals that ``compute_table_counts`` would return.

    ``period_counts`` must cover all periods, and ``recent_bars`` must include every bar dated after ``as_of``.
    """
    future_rows = future_dates(recent_bars, as_of).selectExpr("true AS is_future")
    totals = period_counts.unionByName(
        future_rows, allowMissingColumns=True
    ).selectExpr(
        "sum(n_rows)",
        "count(DISTINCT ticker)",
        "count(is_future)",
        "sum(non_positive_closes)",
        "sum(duplicate_keys)",
    )
    return totals.toDF(*(field.name for field in fields(TableCounts))).fillna(0)


def future_dates(bars: DataFrame, as_of: date) -> DataFrame:
    """Return the bars dated after ``as_of``."""
    return bars.where(_is_future(as_of))


def non_positive_closes(bars: DataFrame) -> DataFrame:
    """Return the bars with a close of zero or less. Missing closes are handled by quality grading, not the audit."""
    return bars.where(_is_non_positive())


def find_invalid_bars(bars: DataFrame, as_of: date) -> DataFrame:
    """Return the bars with a future date or a non-positive close."""
    return bars.where(_is_future(as_of) | _is_non_positive())


def find_violations(bars: DataFrame, as_of: date) -> DataFrame:
    """Return one row per bar and violated rule."""
    is_future = _is_future(as_of)
    is_non_positive = _is_non_positive()
    violations = F.array_compact(
        F.array(
            F.when(is_future, "future_date"),
            F.when(is_non_positive, "non_positive_close"),
        )
    )
    return find_invalid_bars(bars, as_of).select(
        *KEY, F.explode(violations).alias("violation"), "close", "updated_at"
    )


def find_inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Find bars with inconsistent OHLC prices, which can result from filling columns independently."""
    return (
        replace_nan_with_null(bars)
        .selectExpr(
            *KEY,
            "(high < low) IS TRUE AS high_below_low",
            "(open > high OR open < low) IS TRUE AS open_outside",
            "(close > high OR close < low) IS TRUE AS close_outside",
        )
        .where("high_below_low OR open_outside OR close_outside")
    )
