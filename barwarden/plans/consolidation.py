"""Merge multiple sources into one bar table, filling gaps and resolving conflicting closes by consensus."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.operators.cleaning import apply_storage_defaults
from barwarden.operators.deduplication import deduplicate_by_first_arrival
from barwarden.operators.returns import filter_usable_closes
from barwarden.operators.selection import filter_to_universe, union_with_labels
from barwarden.plans.daily import quarantine_rejects
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, Profile
from barwarden.schemas import (
    BARS,
    KEY,
    LONG,
    STORED_VALUES,
    STRING,
    build_schema,
    extend_schema,
)
from barwarden.sources.base import BarSource

CONSOLIDATED_BARS_SCHEMA = extend_schema(
    BARS, build_schema(source=STRING, n_offers=LONG, n_agreeing=LONG)
)


def consolidate(
    sources: Mapping[str, BarSource],
    universe: DataFrame,
    warehouse: Warehouse,
    clock: Clock,
    profile: Profile = SHIPPED,
) -> DataFrame:
    """Upsert the consensus bar and its source name for each key in the universe, and return the table."""
    table = warehouse.bars(CONSOLIDATED_BARS_SCHEMA)
    date_range = profile.dates(clock.as_of)
    with warehouse.audit_trail.recording("consolidate", clock) as run, run.stage(
        "load"
    ):
        bars_by_source = {
            name: deduplicate_by_first_arrival(
                quarantine_rejects(
                    source.extract(universe, date_range, profile.retry), warehouse
                ).bars
            )
            for name, source in sources.items()
        }
        consensus_bars = filter_to_universe(
            select_consensus_bars(bars_by_source), universe
        )
        run.counts["rows_loaded"] = table.upsert(
            apply_storage_defaults(consensus_bars, clock)
        ).n_rows
    return table.read()


def select_consensus_bars(bars_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """For each key, select the full bar with the most common close across sources, breaking ties by source order.

    Each source must have at most one row per key. Only bars with a positive, finite close are considered.
    """
    candidates = {
        name: filter_usable_closes(bars).select(*KEY, *STORED_VALUES)
        for name, bars in bars_by_source.items()
    }
    return (
        union_with_labels(candidates, "source")
        .withColumn(
            "precedence", F.array_position(F.lit(list(bars_by_source)), F.col("source"))
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY ticker, date) AS n_offers")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY ticker, date, close) AS n_agreeing"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY ticker, date ORDER BY n_agreeing DESC, precedence) AS place",
        )
        .where("place = 1")
        .drop("precedence", "place")
    )
