"""Repair a bar table that fails its audit, preserving the invalid rows in quarantine."""

from pyspark.sql import DataFrame

from barwarden.clock import Clock
from barwarden.operators.cleaning import apply_storage_defaults
from barwarden.operators.deduplication import deduplicate_by_latest_delivery
from barwarden.operators.integrity import find_invalid_bars
from barwarden.operators.returns import filter_usable_closes
from barwarden.plans.table_audit import TableAudit, audit_table
from barwarden.plans.warehouse import Warehouse


def repair_bars(warehouse: Warehouse, raw_bars: DataFrame, clock: Clock) -> TableAudit:
    """Quarantine bars with future dates or non-positive closes, reload valid replacements and rerun the audit.

    Replacements come from ``raw_bars``. The quarantine is written before the table is updated atomically, so an
    interrupted repair can be retried. Both tables use the bar table's existing schema.
    """
    schema = warehouse.bars().contents().layout.schema
    table = warehouse.bars(schema)
    with warehouse.audit_trail.recording("repair", clock) as run:
        with run.stage("quarantine"):
            quarantined = warehouse.quarantined_bars(schema).upsert(
                find_invalid_bars(table.read(), clock.as_of)
            )
        with run.stage("reload"):
            valid_bars = filter_usable_closes(raw_bars).where(
                f"date <= DATE '{clock.as_of}'"
            )
            replacements = apply_storage_defaults(
                deduplicate_by_latest_delivery(valid_bars), clock
            )
            table.remove(quarantined.rows, substitutes=replacements)
        with run.stage("audit"):
            return audit_table(warehouse.spark, table.location, clock.as_of)
