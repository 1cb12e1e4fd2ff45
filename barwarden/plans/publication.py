"""Publish validated bars and the history of quality verdicts for downstream consumers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barwarden.clock import Clock
from barwarden.operators.quality import quality_report
from barwarden.operators.quality_history import compute_verdicts_as_of
from barwarden.operators.selection import filter_to_universe
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, QualityRules
from barwarden.storage.snapshots import Snapshot


@dataclass(frozen=True)
class Publication:
    """The published bars, the path to their Parquet files, and the quality report rows for withheld tickers."""

    bars: DataFrame
    path: str
    withheld: DataFrame


def publish_trusted(
    bars: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    clock: Clock,
    rules: QualityRules = SHIPPED.quality,
) -> Publication:
    """Replace the published snapshot with the full history of each universe ticker that passes the quality checks."""
    report = warehouse.keep_report(
        "publication_grades", quality_report(bars, universe, clock, rules), clock.as_of
    )
    snapshot = Snapshot(warehouse.folder("published"), bars.schema)
    snapshot.write(filter_to_universe(bars, report.where("passed")))
    return Publication(
        snapshot.read(), snapshot.current_path(), report.where("NOT passed")
    )


def record_verdicts(
    bars: DataFrame,
    universe: DataFrame,
    dates: Sequence[date],
    warehouse: Warehouse,
    rules: QualityRules = SHIPPED.quality,
) -> DataFrame:
    """Compute quality verdicts as of each date, overwrite those dates' partitions and return the full history."""
    verdicts = compute_verdicts_as_of(bars, universe, dates, rules)
    history = warehouse.history("verdicts", verdicts.schema)
    history.replace_periods(verdicts, (day.isoformat() for day in dates))
    return history.read()
