"""Load weekly, monthly or quarterly bars incrementally, with the same result as a full load.

An upsert replaces a period's entire bar, so the bar must never be aggregated from a subset of its days. To match a
full load, each load requests full periods, the underlying daily bars are stored in case the source no longer has them
all, and a price missing for an entire period is forward-filled from earlier stored bars.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import DateRange
from barwarden.operators.adjustments import INTERVAL_UNITS, roll_up
from barwarden.operators.cleaning import fill_forward
from barwarden.operators.selection import (
    filter_to_universe,
    get_latest_bars,
    union_by_name,
)
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import DATE, DOUBLE, KEY, LONG, RAW_VALUES, STRING, build_schema
from barwarden.storage.layout import Layout
from barwarden.storage.lookback import read_lookback_bars
from barwarden.storage.tables import KeyedTable
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

_DAILY_BARS_SCHEMA = build_schema(
    ticker=STRING,
    bar_date=DATE,
    date=DATE,
    **dict.fromkeys(RAW_VALUES, DOUBLE),
    copies=LONG,
)
_MONTHS_PER_PERIOD = {"1mo": 1, "3mo": 3}


def get_period_range(day: date, interval: str) -> DateRange:
    """Return the date range of the week (starting Monday), month or quarter containing ``day``."""
    if interval == "1wk":
        monday = day - timedelta(day.weekday())
        return DateRange(monday, monday + timedelta(7))
    n_months = _MONTHS_PER_PERIOD[interval]
    start_month = (12 * day.year + day.month - 1) // n_months * n_months
    return DateRange(
        *(
            date(month // 12, month % 12 + 1, 1)
            for month in (start_month, start_month + n_months)
        )
    )


def expand_to_full_periods(
    dates: DateRange, interval: str, bounds: DateRange
) -> DateRange:
    """Expand ``dates`` to period boundaries. Endpoints originally within ``bounds`` are clamped to ``bounds``."""
    if interval not in INTERVAL_UNITS or dates.start >= dates.end:
        return dates
    start = get_period_range(dates.start, interval).start
    end = (
        dates.end
        if dates.end >= bounds.end
        else min(get_period_range(dates.end - timedelta(1), interval).end, bounds.end)
    )
    return DateRange(
        start if dates.start < bounds.start else max(start, bounds.start), end
    )


def store_and_resample_daily_bars(
    daily_bars: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert daily bars and resample each affected period from all its stored days, without imputing nulls.

    Daily bars are partitioned by their period's bar date, so only the partitions just written are read.
    """
    layout = Layout(
        _DAILY_BARS_SCHEMA,
        ("ticker", "bar_date", "date"),
        "bar_date",
        warehouse.grain,
        warehouse.buckets,
    )
    daily_table = KeyedTable(warehouse.spark, warehouse.folder("days").path, layout)
    upserted = daily_table.upsert(
        daily_bars.withColumn(
            "bar_date", F.trunc("date", INTERVAL_UNITS[warehouse.interval])
        )
    )
    resampled = roll_up(
        daily_table.contents().scan(upserted.partitions), warehouse.interval
    )
    return resampled.join(
        upserted.rows.selectExpr("ticker", "bar_date AS date").distinct(), list(KEY)
    )


def forward_fill_from_stored(
    bars: DataFrame, warehouse: Warehouse, table: KeyedTable, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``bars`` from both incoming and stored rows. Only tickers with nulls are looked up."""
    if not table.periods():
        return bars
    bars = materialise(bars, "periods")
    metrics = WriteMetrics(first="min(date)")
    incomplete_bars = bars.where(" OR ".join(f"{name} IS NULL" for name in columns))
    keys_to_fill = materialise(
        metrics.watching(incomplete_bars.select(*KEY)), "lacking-periods"
    )
    if (first_null_date := metrics.figures()["first"]) is None:
        return bars
    seed_bars = get_latest_bars(
        read_lookback_bars(
            table,
            keys_to_fill,
            1,
            first_null_date,
            warehouse.days_per_bar,
            before=first_null_date,
        ),
        1,
    )
    stored_bars = union_by_name(
        [
            filter_to_universe(seed_bars, keys_to_fill),
            table.read(since=first_null_date, tickers=keys_to_fill),
        ]
    )
    stored_only = stored_bars.join(bars, list(KEY), "left_anti").selectExpr(
        *KEY, *columns, "true AS is_stored"
    )
    return (
        fill_forward(union_by_name([bars, stored_only]), columns)
        .where("is_stored IS NULL")
        .drop("is_stored")
    )
