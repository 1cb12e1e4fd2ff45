"""Repartition a growing bar table with a finer date grain or more ticker buckets.

Restating a ticker rewrites its bucket, so the cost grows with the universe unless the bucket count is increased.
"""

from dataclasses import replace

from barwarden.clock import Clock
from barwarden.plans.warehouse import Warehouse
from barwarden.storage.layout import Grain


def repartition_bars(
    warehouse: Warehouse,
    clock: Clock,
    grain: Grain | None = None,
    buckets: int | None = None,
) -> None:
    """Rewrite the bar table with the given partitioning, preserving all columns. Omitted settings are unchanged.

    The rewrite is atomic, so an interrupted run can be retried. Nothing is written if the layout already matches.
    Streams resume from their checkpoints. Streaming state and audit counts are rebuilt on next use.
    """
    table = warehouse.bars()
    contents = table.contents()
    overrides = {
        name: value
        for name, value in {"grain": grain, "buckets": buckets}.items()
        if value is not None
    }
    layout = replace(contents.layout, **overrides)
    if layout == contents.layout:
        return
    with warehouse.audit_trail.recording("repartition", clock) as run, run.stage(
        "rewrite"
    ):
        table.rewrite(
            replace(contents, layout=layout, homes={}),
            contents.scan(contents.partitions(), layout.schema),
            [],
        )
