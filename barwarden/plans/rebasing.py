"""Rebase stored price histories to the provider's current price basis.

After a split, the provider restates only the dates it still delivers, so older stored bars would show a false jump.
"""

from pyspark.sql import DataFrame

from barwarden.clock import Clock
from barwarden.operators.cleaning import with_load_timestamp
from barwarden.operators.deduplication import deduplicate_by_latest_delivery
from barwarden.operators.restatements import rebase_prices, find_restated_tickers
from barwarden.operators.selection import filter_to_universe
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import KEY, PRICES
from barwarden.storage.workspace import materialise


def rebase_bars(
    warehouse: Warehouse,
    raw_bars: DataFrame,
    clock: Clock,
    min_dates: int = 5,
    tolerance: float = 0.001,
) -> DataFrame:
    """Rebase the full history of each ticker restated in ``raw_bars`` and return the adjustment factors.

    Detection reads only partitions that overlap ``raw_bars``, and only the affected tickers' buckets are rewritten.
    Factors are saved under ``restatements`` before the table is updated atomically, so an interrupted run can be
    retried. Rerunning after success finds no restatements and leaves both tables unchanged.
    """
    table = warehouse.bars(warehouse.bars().contents().layout.schema)
    with warehouse.audit_trail.recording("rebase", clock) as run:
        with run.stage("compare"):
            current_bars = materialise(
                deduplicate_by_latest_delivery(raw_bars).select(*KEY, *PRICES),
                "current-bars",
            )
            restatements = find_restated_tickers(
                current_bars,
                table.read_partitions_of(current_bars),
                min_dates,
                tolerance,
            )
            dated_restatements = restatements.selectExpr(
                f"DATE '{clock.as_of}' AS as_of", "*"
            )
            factors = warehouse.history(
                "restatements", dated_restatements.schema
            ).upsert(dated_restatements)
        with run.stage("load"):
            rebased_bars = rebase_prices(
                table.read(tickers=factors.rows),
                filter_to_universe(current_bars, factors.rows),
                factors.rows,
            )
            upserted = table.upsert(with_load_timestamp(rebased_bars, clock))
        run.counts = {"tickers_loaded": factors.n_rows, "rows_loaded": upserted.n_rows}
    return factors.rows.drop("as_of")
