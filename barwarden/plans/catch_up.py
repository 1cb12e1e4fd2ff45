"""Process a backlog of deliveries in order: one run per delivery, each with its own clock and audit row.

Loading deliveries individually would repeatedly rewrite the same partitions. Since the latest delivery for a key
determines its row, consecutive runs are instead cleaned as a batch and written in a single upsert. A failed batch is
bisected until the failing run is isolated; the failure is recorded and later runs continue. The next catch-up retries
the failed run and replays those after it, so the latest delivery still takes precedence.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.operators.cleaning import impute_missing_values
from barwarden.operators.deduplication import deduplicate_by_first_arrival
from barwarden.operators.selection import filter_to_universe, union_by_name
from barwarden.plans.audit_trail import DELIVERY_COUNT_COLUMNS, RunRecord
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, Profile
from barwarden.schemas import DATE, KEY, LONG, TIMESTAMP, build_schema
from barwarden.session import literal_frame

logger = logging.getLogger(__name__)

_JOB_NAME = "delivery"
_SERIES_KEY = ("ticker", "delivery_id")
_SCHEDULE_SCHEMA = build_schema(
    delivery_id=LONG, start_date=DATE, end_date=DATE, updated_at=TIMESTAMP
)


@dataclass(frozen=True)
class CatchUpJob:
    """Loads the deliveries in ``raw`` in batches of at most ``runs_per_pass``, with one upsert per batch."""

    raw: DataFrame
    universe: DataFrame
    warehouse: Warehouse
    profile: Profile = SHIPPED
    runs_per_pass: int = 64

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process pending deliveries and return each run's counts, which are null for failed runs."""
        self.warehouse.bars(self.profile.schema).create()
        audit_trail = self.warehouse.audit_trail
        (last_run_no,) = audit_trail.read().selectExpr("max(run_no)").first()
        for batch in batched(
            _get_pending_deliveries(deliveries, audit_trail.read()), self.runs_per_pass
        ):
            self._attempt(batch)
        return (
            audit_trail.read()
            .where(F.col("run_no") > (last_run_no or 0))
            .select("delivery_id", "as_of", *DELIVERY_COUNT_COLUMNS)
        )

    def _attempt(self, batch: Sequence[Row]) -> None:
        runs = [
            RunRecord(
                _JOB_NAME,
                Clock(row.started_at, row.as_of),
                row.delivery_id,
                share=1 / len(batch),
            )
            for row in batch
        ]
        try:
            runs = self._load(runs)
        except Exception as error:
            if len(batch) > 1:
                self._attempt(batch[: len(batch) // 2])
                self._attempt(batch[len(batch) // 2 :])
                return
            logger.exception("delivery %s failed", runs[0].delivery_id)
            runs[0].error = error
        self.warehouse.audit_trail.append(runs)

    def _load(self, runs: Sequence[RunRecord]) -> list[RunRecord]:
        """Upsert the latest row per key across ``runs`` and return the runs with their counts."""
        table = self.warehouse.bars(self.profile.schema)
        # One row per run in the batch, so small enough to broadcast.
        schedule = F.broadcast(
            literal_frame(
                self.warehouse.spark,
                list(map(self._schedule_row, runs)),
                _SCHEDULE_SCHEMA,
            )
        )
        received_bars = self.raw.where(
            F.col("delivery_id").isin([run.delivery_id for run in runs])
        )
        in_range_bars = received_bars.join(schedule, "delivery_id").where(
            "date >= start_date AND date < end_date"
        )
        deduped_bars = filter_to_universe(
            deduplicate_by_first_arrival(in_range_bars, _SERIES_KEY), self.universe
        ).repartition("ticker")
        delivery_window = "PARTITION BY ticker, date ORDER BY delivery_id"
        latest_bars = (
            impute_missing_values(deduped_bars, self.profile.cleaning, _SERIES_KEY)
            .selectExpr(
                "*",
                f"collect_list(struct(delivery_id, copies)) OVER ({delivery_window}) AS loads",
                f"lead(delivery_id) OVER ({delivery_window}) IS NULL AS is_last",
            )
            .where("is_last")
        )
        snapshot = table.contents()
        table_rows = snapshot.scan(snapshot.homes).count()
        with table.upserting(latest_bars, notes=["loads"]) as upsert_result:
            totals = _count_per_delivery(
                received_bars,
                upsert_result.rows,
                snapshot.scan(upsert_result.partitions),
            )
        runs_with_counts = []
        for run in runs:
            n_received, n_in_scope, n_distinct, n_inserted = totals.get(
                run.delivery_id, (0, 0, 0, 0)
            )
            table_rows += n_inserted
            counts = (
                n_received,
                n_received - n_in_scope,
                n_in_scope - n_distinct,
                n_inserted,
                n_distinct - n_inserted,
                table_rows,
            )
            runs_with_counts.append(
                replace(
                    run, counts=dict(zip(DELIVERY_COUNT_COLUMNS, counts, strict=True))
                )
            )
        return runs_with_counts

    def _schedule_row(self, run: RunRecord) -> dict[str, object]:
        date_range = self.profile.dates(run.clock.as_of)
        return {
            "delivery_id": run.delivery_id,
            "start_date": date_range.start,
            "end_date": date_range.end,
            "updated_at": run.clock.now.replace(microsecond=0),
        }


def _get_pending_deliveries(deliveries: DataFrame, audit_trail: DataFrame) -> list[Row]:
    """Return all deliveries starting from the first that has not succeeded since its predecessor last did."""
    last_successes = (
        audit_trail.where("status = 'ok'")
        .groupBy("delivery_id")
        .agg(F.expr("max(run_no) AS run_no"))
    )
    schedule = (
        deliveries.join(last_successes, "delivery_id", "left")
        .fillna({"run_no": 0})
        .orderBy("delivery_id")
        .collect()
    )
    run_no_pairs = pairwise([0, *(row.run_no for row in schedule)])
    return next(
        (
            schedule[index:]
            for index, (previous, current) in enumerate(run_no_pairs)
            if current <= previous
        ),
        [],
    )


def _count_per_delivery(
    received_bars: DataFrame, upserted_bars: DataFrame, existing_bars: DataFrame
) -> dict[int, list[int]]:
    """Count each delivery's received rows, in-scope rows, distinct in-scope keys and newly inserted keys."""
    inserted_bars = upserted_bars.join(existing_bars, list(KEY), "left_anti")
    count_dfs = [
        received_bars.selectExpr("delivery_id", "1 AS received"),
        upserted_bars.selectExpr("inline(loads) AS (delivery_id, wanted)", "1 AS kept"),
        inserted_bars.selectExpr("loads[0].delivery_id AS delivery_id", "1 AS new"),
    ]
    totals = (
        union_by_name(count_dfs)
        .groupBy("delivery_id")
        .sum("received", "wanted", "kept", "new")
        .fillna(0)
    )
    return {delivery_id: counts for delivery_id, *counts in totals.collect()}
