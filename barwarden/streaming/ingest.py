"""Incremental ingestion of deliveries that keeps the bar table identical to a full reload.

Each key takes its row from the latest delivery that contains it. A late or corrected bar also changes any prices
forward-filled from it, so the table stores lineage columns and fill flags with each bar. These are not visible to
readers of the standard nine columns.

A batch reads only the buckets for its own tickers. New dates are forward-filled from a summary of each ticker's last
prices. For a late or redelivered bar, the job reads that ticker's partitions from the preceding one up to the first
that no fill propagates through: usually three, regardless of the bar's age or the rest of the batch.

Stored and incoming bars are shuffled once, by ticker. The same tasks deduplicate, forward-fill and write the table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.operators.cleaning import (
    fill_null_dividend,
    fill_forward,
    with_load_timestamp,
    truncate_volume,
)
from barwarden.operators.cleaning_findings import price_outliers
from barwarden.operators.deduplication import DELIVERY_PRECEDENCE, replace_nan_with_null
from barwarden.operators.joins import MAX_BROADCAST_ROWS
from barwarden.operators.selection import union_by_name, drop_null_keys
from barwarden.plans.daily import grade_table
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, CleaningRules, Profile
from barwarden.schemas import (
    BARS,
    BOOLEAN,
    DATE,
    DOUBLE,
    KEY,
    LONG,
    PRICES,
    STORED_VALUES,
    STRING,
    build_schema,
    extend_schema,
)
from barwarden.storage.layout import BatchSize, Grain, Layout, Partition
from barwarden.storage.tables import TableState, KeyedTable
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import COMPRESSION_CODEC, materialise
from barwarden.streaming.feeds import process_available_batches
from barwarden.streaming.summaries import FILLED_FLAGS, TickerSummaries

_LINEAGE_SCHEMA = build_schema(
    delivery_id=LONG, ingest_seq=LONG, **dict.fromkeys(FILLED_FLAGS.values(), BOOLEAN)
)
_FIRST_SENT_SCHEMA = build_schema(
    first_delivery_id=LONG, first_ingest_seq=LONG, first_close=DOUBLE
)
_ALL_PRICES = f"struct({', '.join(PRICES)})"
_FIRST_SENT_STRUCT = (
    "IF(first_delivery_id IS NULL, NULL,"
    " struct(first_delivery_id, first_ingest_seq, stored_prices IS NULL AS first_is_new, first_close))"
)
_HAS_CHANGED = (
    f"first_is_new OR (delivery_id IS NOT NULL AND NOT stored_prices <=> {_ALL_PRICES})"
)
# No price history has this many days, so a ticker with more rows in a batch is being redelivered repeatedly.
_MAX_ROWS_PER_TICKER = 20_000
_MAX_SKEWED_TICKERS = 1_000

INGESTED_BARS = extend_schema(extend_schema(BARS, _LINEAGE_SCHEMA), _FIRST_SENT_SCHEMA)
MOVE_ALERTS = build_schema(
    ticker=STRING, date=DATE, previous_close=DOUBLE, close=DOUBLE, daily_return=DOUBLE
)


@dataclass(frozen=True)
class BarIngest:
    """Merges a stream of raw bars into the warehouse's bar table.

    If ``alert_rules`` is set, it also maintains a table of active alerts for extreme price moves.
    """

    warehouse: Warehouse
    clock: Clock
    alert_rules: CleaningRules | None = None

    @property
    def table(self) -> KeyedTable:
        """The bar table, including its lineage columns."""
        return self.warehouse.bars(INGESTED_BARS)

    @property
    def alerts(self) -> KeyedTable:
        """The table of active alerts."""
        layout = Layout(MOVE_ALERTS, grain=Grain.YEAR, buckets=self.warehouse.buckets)
        return KeyedTable(
            self.warehouse.spark, self.warehouse.folder("move_alerts").path, layout
        )

    def run(self, feed: DataFrame) -> None:
        """Load the data that has arrived since the last run."""
        self.table.create()
        process_available_batches(
            feed, self.warehouse.folder("checkpoints") / "ingest", self.apply
        )

    def run_and_grade(
        self, feed: DataFrame, universe: DataFrame, profile: Profile = SHIPPED
    ) -> DataFrame:
        """Call ``run``, then grade the whole universe even if no data arrived, so that stale tickers are detected."""
        self.run(feed)
        return grade_table(self.warehouse, universe, self.clock, profile)

    def apply(self, batch_df: DataFrame) -> None:
        """Merge one batch. Only its tickers can change, each from its earliest date in the batch onward."""
        snapshot = self.table.contents()
        metrics = WriteMetrics(
            buckets=F.collect_set(snapshot.layout.bucket()),
            **snapshot.layout.size_aggregates(),
        )
        incoming_df = materialise(
            metrics.watching(_to_storage_columns(drop_null_keys(batch_df))),
            "batch",
            codec=COMPRESSION_CODEC,
        )
        stats = metrics.figures()
        if not (buckets := set(stats["buckets"])):
            return
        size = BatchSize(stats["n_rows"], stats["n_periods"])
        summaries = TickerSummaries(self.table, self.warehouse.folder("ticker_state"))
        candidates_df, size = _union_affected_rows(
            snapshot,
            _deduplicate_skewed_tickers(_to_merge_candidates(incoming_df), size),
            summaries.read(buckets),
            size,
        )
        refilled_df = _recompute_fills(
            _merge_with_stored(_revert_fills(candidates_df))
        ).withColumn("has_changed", F.expr(_HAS_CHANGED))
        if self.alert_rules is not None:
            refilled_df = materialise(
                _select_changes_and_closes(refilled_df),
                "refilled",
                codec=COMPRESSION_CODEC,
            )
            self._refresh_alerts(refilled_df)
        self.table.for_dealt(size).upsert(
            with_load_timestamp(refilled_df.where("has_changed"), self.clock)
        )
        summaries.refresh(buckets)

    def corrected_closes(self) -> DataFrame:
        """Return closes that differ from a load of first deliveries only, with cause ``resent`` or ``refilled``."""
        closes_df = self.table.read().selectExpr(
            *KEY,
            "IF(first_delivery_id IS NULL, close, first_close) AS original_close",
            "close AS final_close",
            "IF(first_close <=> IF(close_filled, NULL, close), 'refilled', 'resent') AS cause",
        )
        return fill_forward(closes_df, ["original_close"]).where(
            "NOT original_close <=> final_close"
        )

    def _refresh_alerts(self, refilled_df: DataFrame) -> None:
        """Recompute alerts for the refilled bars, removing any that no longer apply."""
        snapshot = self.alerts.contents()
        affected_keys = refilled_df.where("NOT is_lead").select(*KEY)
        affected_partitions = snapshot.layout.partitions_of(affected_keys)
        # Force a sort-merge join: sorted keys compress so well in Parquet that Spark would broadcast millions of them.
        retained_df = snapshot.scan(affected_partitions).join(
            affected_keys.hint("merge"), list(KEY), "left_anti"
        )
        seed_keys = refilled_df.where("is_lead").select(*KEY)
        new_alerts_df = price_outliers(refilled_df, self.alert_rules).join(
            seed_keys.hint("merge"), list(KEY), "left_anti"
        )
        self.alerts.rewrite(
            snapshot, union_by_name([retained_df, new_alerts_df]), affected_partitions
        )


def _union_affected_rows(
    snapshot: TableState,
    incoming_df: DataFrame,
    summaries_df: DataFrame,
    size: BatchSize,
) -> tuple[DataFrame, BatchSize]:
    """Return the union of the batch and the stored rows it can affect, repartitioned by ticker, and its size.

    The stored rows form contiguous segments. Each includes at least the bar before its ``since`` date to seed the fill.
    """
    layout = snapshot.layout
    incoming_df = incoming_df.selectExpr("*", "true AS is_new", "date(NULL) AS since")
    if not snapshot.homes:
        return layout.dealt(union_by_name([snapshot.scan([]), incoming_df]), size), size
    period = layout.grain.starts(F.col("date"))
    batch_periods_df = incoming_df.groupBy("ticker", period.alias("period")).agg(
        F.expr("min(date) AS since")
    )
    partitions = F.collect_set(F.concat("period", F.lit("/"), layout.bucket()))
    metrics = WriteMetrics(partitions=partitions, n_needed="count(period)")
    to_read_df = materialise(
        metrics.watching(_get_periods_to_read(batch_periods_df, summaries_df)),
        "needed-periods",
    )
    stored_df = snapshot.scan(
        sorted(map(Partition.parse, metrics.figures()["partitions"]))
    )
    size = size._replace(n_rows=size.n_rows + stored_df.count())
    seed_and_incoming_dfs = [
        to_read_df.where("period IS NULL").select("ticker", "since", "last.*"),
        incoming_df,
    ]
    periods_df = to_read_df.where("period IS NOT NULL").drop("last")
    if metrics.figures()["n_needed"] <= MAX_BROADCAST_ROWS:
        affected_df = stored_df.withColumn("period", period).join(
            F.broadcast(periods_df), ["ticker", "period"]
        )
        return (
            layout.dealt(union_by_name([affected_df, *seed_and_incoming_dfs]), size),
            size,
        )
    # Too many periods to broadcast. Filtering first would need an extra shuffle, so filter after repartitioning.
    lookup_df = periods_df.groupBy("ticker").agg(
        F.expr("map_from_entries(collect_list((period, since))) AS reach")
    )
    candidates_df = (
        layout.dealt(union_by_name([stored_df, *seed_and_incoming_dfs]), size)
        .join(layout.dealt(lookup_df, size).hint("shuffle_hash"), "ticker", "left")
        .withColumn(
            "since",
            F.when(
                F.isnull("is_new"),
                F.coalesce("since", F.try_element_at("reach", period)),
            ),
        )
    )
    return candidates_df.where("is_new OR since IS NOT NULL").drop("reach"), size


def _get_periods_to_read(
    batch_periods_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Return each stored ``period`` to read per ticker, with the date (``since``) from which its bars can change.

    A change propagates from a period in the batch up to and including the next anchor period with no incoming rows.
    A ticker whose incoming rows all follow its ``last`` bar needs no read and gets a single row with a null period.
    """
    period_window = "PARTITION BY ticker ORDER BY period"
    candidate_periods = (
        "IF(earliest > last.date, NULL, array_union(periods, map_keys(arrivals)))"
    )
    preceding_window = (
        f"{period_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    segment_id = f"count_if(is_anchor AND arrival IS NULL) OVER ({preceding_window})"
    running_min_date = "min(arrival) OVER (PARTITION BY ticker, stretch ORDER BY period ROWS UNBOUNDED PRECEDING)"
    return (
        batch_periods_df.groupBy("ticker")
        .agg(
            F.expr("min(since) AS earliest"),
            F.expr("map_from_entries(collect_list((period, since))) AS arrivals"),
        )
        .join(summaries_df, "ticker")
        .selectExpr("*", f"explode_outer({candidate_periods}) AS period")
        .selectExpr(
            "ticker",
            "period",
            "last",
            "IF(period IS NULL, earliest, arrivals[period]) AS arrival",
            "array_contains(periods, period) AS is_stored",
            "array_contains(anchors, period) AS is_anchor",
        )
        .selectExpr(
            "*",
            f"{segment_id} AS stretch",
            f"lead(arrival) OVER ({period_window}) AS next_arrival",
        )
        .selectExpr("*", f"coalesce({running_min_date}, next_arrival) AS since")
        .where("since IS NOT NULL AND is_stored IS NOT FALSE")
        .select("ticker", "period", "since", "last")
    )


def _to_storage_columns(incoming_df: DataFrame) -> DataFrame:
    """Normalize incoming bars and select the columns stored in the table."""
    normalized_df = fill_null_dividend(
        truncate_volume(replace_nan_with_null(incoming_df))
    )
    return normalized_df.select(*KEY, *STORED_VALUES, "delivery_id", "ingest_seq")


def _to_merge_candidates(df: DataFrame) -> DataFrame:
    """Initialize the ``first_*`` columns, since any incoming bar may be both the first and the latest for its key."""
    return df.selectExpr(
        "*",
        *(
            f"{name.removeprefix('first_')} AS {name}"
            for name in _FIRST_SENT_SCHEMA.names
        ),
    )


def _revert_fills(candidates_df: DataFrame) -> DataFrame:
    """Null out filled prices in stored rows from ``since`` onward, saving the previous values in ``stored_prices``."""
    raw_prices = {
        price: F.expr(f"IF({flag} AND date >= since, NULL, {price})")
        for price, flag in FILLED_FLAGS.items()
    }
    return candidates_df.withColumns(
        {"stored_prices": F.expr(f"IF(is_new, NULL, {_ALL_PRICES})"), **raw_prices}
    )


def _deduplicate_skewed_tickers(candidates_df: DataFrame, size: BatchSize) -> DataFrame:
    """Pre-deduplicate the few tickers with enough duplicates to overload a single task."""
    skew_threshold = max(_MAX_ROWS_PER_TICKER, size.n_rows // _MAX_SKEWED_TICKERS)
    skewed_df = (
        candidates_df.groupBy("ticker").count().where(F.col("count") > skew_threshold)
    )
    if size.n_rows <= skew_threshold or not (
        tickers := [row.ticker for row in skewed_df.collect()]
    ):
        return candidates_df
    is_skewed = F.col("ticker").isin(tickers)
    return union_by_name(
        [
            candidates_df.where(~is_skewed),
            materialise(_deduplicate_batch(candidates_df.where(is_skewed)), "settled"),
        ]
    )


def _deduplicate_batch(candidates_df: DataFrame) -> DataFrame:
    """Keep the latest row and the first delivered close for each key. Duplicates are combined map-side."""
    row_struct = f"struct({', '.join(STORED_VALUES)}, delivery_id, ingest_seq)"
    deduplicated_df = candidates_df.groupBy(*KEY).agg(
        F.expr(f"max_by({row_struct}, {DELIVERY_PRECEDENCE}) AS latest"),
        F.expr(
            f"min(IF(first_delivery_id IS NULL, NULL, struct({', '.join(_FIRST_SENT_SCHEMA.names)}))) AS first"
        ),
    )
    return deduplicated_df.select(*KEY, "latest.*", "first.*")


def _merge_with_stored(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate stored and incoming rows as in ``_deduplicate_batch``, preferring a stored row over its replay.

    Duplicates are adjacent in the sort order that the forward fill needs, so both steps share one shuffle. Of the rows
    before a segment's ``since`` date, only the last is kept, as the seed row (``is_lead``).
    """
    precedence_window = "PARTITION BY ticker ORDER BY date, delivery_id, ingest_seq DESC NULLS FIRST, is_new NULLS LAST"
    key_window = (
        "PARTITION BY ticker ORDER BY date RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    return (
        candidates_df.withColumn(
            "next", F.expr(f"lead(date) OVER ({precedence_window})")
        )
        .withColumn("first", F.expr(f"min({_FIRST_SENT_STRUCT}) OVER ({key_window})"))
        .where("(next = date OR next < since) IS NOT TRUE")
        .withColumn("is_lead", F.expr("(date < since) IS TRUE"))
        .select(
            *KEY,
            *STORED_VALUES,
            "delivery_id",
            "ingest_seq",
            "stored_prices",
            "is_lead",
            "first.*",
        )
    )


def _recompute_fills(merged_df: DataFrame) -> DataFrame:
    """Forward-fill and flag missing prices, restarting at each segment so that fills never cross unread bars."""
    flag_exprs = (f"{price} IS NULL AS {flag}" for price, flag in FILLED_FLAGS.items())
    return fill_forward(merged_df.selectExpr("*", *flag_exprs), restart="is_lead")


def _select_changes_and_closes(refilled_df: DataFrame) -> DataFrame:
    """Keep changed rows in full and, for unchanged rows, null out the columns that alerts do not need."""
    alert_columns = (*KEY, "close", "is_lead", "has_changed")
    other_columns = (
        name
        for name in INGESTED_BARS.names
        if name in refilled_df.columns and name not in alert_columns
    )
    return refilled_df.selectExpr(
        *alert_columns,
        *(f"IF(has_changed, {name}, NULL) AS {name}" for name in other_columns),
    )
