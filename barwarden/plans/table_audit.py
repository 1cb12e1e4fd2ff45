"""Integrity audits for bar tables. An audit reports every check and never raises, regardless of the table's state."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.operators.integrity import (
    TableCounts,
    merge_period_counts,
    compute_period_counts,
    compute_table_counts,
)
from barwarden.operators.selection import distinct_tickers
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import BOOLEAN, LONG, STRING, build_schema
from barwarden.session import literal_frame
from barwarden.storage.counts import open_bar_counts
from barwarden.storage.tables import find_bars

logger = logging.getLogger(__name__)

AUDIT_REPORT_SCHEMA = build_schema(
    check_name=STRING, severity=STRING, violations=LONG, passed=BOOLEAN
)


@dataclass(frozen=True)
class TableAudit:
    """Violation counts per check, plus table counts if the table was readable. Only errors fail the audit."""

    errors: Mapping[str, int]
    warnings: Mapping[str, int] = field(default_factory=dict)
    counts: TableCounts | None = None

    @property
    def passed(self) -> bool:
        """Whether all error-level checks passed, making the table fit for downstream use."""
        return not any(self.errors.values())

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, plus an ``overall`` row counting the failed error-level checks."""
        errors = {
            **self.errors,
            "overall": sum(count > 0 for count in self.errors.values()),
        }
        rows = [
            {
                "check_name": name,
                "severity": severity,
                "violations": count,
                "passed": count == 0,
            }
            for severity, checks in (("warning", self.warnings), ("error", errors))
            for name, count in checks.items()
        ]
        return literal_frame(spark, rows, AUDIT_REPORT_SCHEMA)


def audit_table(
    spark: SparkSession,
    table: str,
    as_of: date,
    expected_universe: DataFrame | None = None,
) -> TableAudit:
    """Audit the bar table with the given catalog name or location.

    A table without tickers fails unless ``expected_universe`` is given. In that case, having no rows or fewer tickers
    than expected is only a warning.
    """

    def compute_counts() -> DataFrame | None:
        bars = find_bars(spark, table)
        return None if bars is None else compute_table_counts(bars, as_of)

    return _run_audit(table, compute_counts, expected_universe)


def audit_incrementally(
    warehouse: Warehouse, as_of: date, expected_universe: DataFrame | None = None
) -> TableAudit:
    """Run the ``audit_table`` checks, recounting only partitions written since the last incremental audit.

    Counts for unchanged partitions are cached under ``audit_counts``. Files corrupted or added externally in those
    partitions are not detected, so run the full audit periodically.
    """
    table = warehouse.bars()

    def compute_counts() -> DataFrame | None:
        if not table.exists():
            return None
        contents = table.contents()
        counts = open_bar_counts(contents, warehouse.audit_counts)
        counts.refresh(
            lambda change: compute_period_counts(
                change.rows, contents.layout.grain.starts(F.col("date"))
            )
        )
        return merge_period_counts(
            counts.read(),
            contents.scan(contents.partitions(since=as_of + timedelta(1))),
            as_of,
        )

    return _run_audit(table.location, compute_counts, expected_universe)


def _run_audit(
    table: str,
    compute_counts: Callable[[], DataFrame | None],
    expected_universe: DataFrame | None,
) -> TableAudit:
    try:
        counts_df = compute_counts()
        if counts_df is None:
            return TableAudit({"table_exists": 1})
        counts = TableCounts(*counts_df.first())
    except Exception:
        logger.exception("the bar table %s cannot be read", table)
        return TableAudit({"table_exists": 0, "table_readable": 1})
    errors = {
        "table_exists": 0,
        "no_future_dates": counts.future_dates,
        "positive_closes": counts.non_positive_closes,
        "unique_keys": counts.duplicate_keys,
    }
    if expected_universe is None:
        return TableAudit(
            {**errors, "has_tickers": int(counts.table_tickers == 0)}, counts=counts
        )
    ticker_shortfall = max(
        distinct_tickers(expected_universe).count() - counts.table_tickers, 0
    )
    return TableAudit(
        errors,
        {"has_rows": int(counts.table_rows == 0), "ticker_count": ticker_shortfall},
        counts,
    )
