"""Tests that lookback reads return each ticker's latest bars and scan only the required partitions."""

from dataclasses import replace
from datetime import date

import pytest

from barwarden.operators.quality import quality_report
from barwarden.operators.selection import (
    filter_to_universe,
    get_latest_bars,
    universe_of,
)
from barwarden.plans.daily import compute_stored_quality
from barwarden.plans.table_audit import audit_incrementally
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import PROFILES
from barwarden.storage.lookback import newest_bars, read_lookback_bars
from tests.comparison import assert_same_table
from tests.frames import (
    CLOCK,
    FRIDAY,
    get_bucket,
    column,
    corrupt_partitions,
    make_df,
    history,
)

BARS = [
    *history("ACTIVE", range(100, 430)),
    *history("BUSY", [1, *range(100, 420)]),
    *history("DELISTED", [5, 50, 51], date(2021, 6, 1)),
    *history("SPARSE", range(100, 700))[::40],
    *history("EARLY", [1, 2], date(2099, 1, 5)),
]


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), buckets=4)
    warehouse.bars().upsert(make_df(spark, BARS))
    return warehouse


@pytest.fixture
def universe(spark):
    return universe_of(
        spark, ["ACTIVE", "DELISTED", "SPARSE", "SPARSE", "EARLY", "ABSENT"]
    )


@pytest.mark.parametrize(
    ("n", "as_of"),
    [(1, FRIDAY), (12, FRIDAY), (5, date(2001, 1, 1)), (10**9, date(2500, 1, 1))],
)
def test_newest_bars_match_full_scan(spark, stocked, universe, n, as_of):
    expected = get_latest_bars(filter_to_universe(make_df(spark, BARS), universe), n)
    assert_same_table(
        newest_bars(stocked.bars(), universe, n, as_of), expected.toArrow()
    )


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_quality_report_matches_full_scan(spark, stocked, universe, profile):
    expected = quality_report(make_df(spark, BARS), universe, CLOCK, profile.quality)
    assert_same_table(
        compute_stored_quality(stocked, universe, CLOCK, profile), expected.toArrow()
    )


def test_scans_old_periods_only_in_buckets_of_tickers_with_too_few_bars(
    spark, warehouse
):
    warehouse = replace(warehouse, buckets=64)
    table = warehouse.bars()
    table.upsert(make_df(spark, BARS))
    required_buckets = {get_bucket(table, ticker) for ticker in ("DELISTED", "ABSENT")}
    assert required_buckets.isdisjoint(
        get_bucket(table, ticker) for ticker in ("ACTIVE", "BUSY")
    )
    corrupt_partitions(
        table,
        (
            p
            for p in table.contents().partitions(before=date(2023, 2, 1))
            if p.bucket not in required_buckets
        ),
    )
    report = compute_stored_quality(
        warehouse, universe_of(spark, ["ABSENT", "ACTIVE", "BUSY", "DELISTED"]), CLOCK
    )
    assert column(report, "valid_prices", ["ticker"]) == [False, True, True, True]
    assert column(report, "no_extreme_moves", ["ticker"]) == [False, True, True, False]


def test_audit_counts_prune_old_partitions_without_required_bars(spark, warehouse):
    warehouse = replace(warehouse, buckets=1)
    bars = make_df(
        spark, BARS + history("NEW", [1]) + history("DELISTED", [4], date(2020, 6, 1))
    )
    table = warehouse.bars()
    universe = universe_of(spark, ["ABSENT", "ACTIVE", "DELISTED", "NEW"])
    table.upsert(bars)
    audit_incrementally(warehouse, FRIDAY)
    old_partitions = table.contents().partitions(before=date(2024, 3, 1))
    corrupt_partitions(
        table,
        (p for p in old_partitions if p.period not in ("2021-05-01", "2021-06-01")),
    )
    actual = newest_bars(table, universe, 3, FRIDAY, counts=warehouse.audit_counts)
    assert_same_table(
        actual, get_latest_bars(filter_to_universe(bars, universe), 3).toArrow()
    )


def test_lookback_reflects_writes_since_last_audit(spark, warehouse, universe):
    warehouse = replace(warehouse, buckets=2)
    table = warehouse.bars()
    table.upsert(make_df(spark, BARS + history("DELISTED", [3, 4], date(2020, 6, 2))))
    audit_incrementally(warehouse, FRIDAY)
    table.upsert(
        make_df(
            spark,
            history("ABSENT", [7], date(2023, 5, 2))
            + history("ABSENT", [8], date(2019, 5, 2)),
        )
    )
    table.remove(
        make_df(spark, history("DELISTED", [5, 50], date(2021, 5, 31))),
        make_df(spark, []),
    )
    actual = newest_bars(table, universe, 3, FRIDAY, counts=warehouse.audit_counts)
    assert_same_table(
        actual, get_latest_bars(filter_to_universe(table.read(), universe), 3).toArrow()
    )


def test_lookback_respects_exclusive_end_date(spark, stocked):
    before = date(2024, 2, 14)
    bars = read_lookback_bars(
        stocked.bars(), universe_of(spark, ["ACTIVE"]), 1, before, before=before
    )
    assert bars.where("ticker = 'ACTIVE'").selectExpr(
        "min(date)", "max(date)"
    ).first() == (
        date(2024, 2, 1),
        date(2024, 2, 13),
    )


def test_missing_table_or_empty_universe_returns_no_bars(
    spark, warehouse, stocked, universe
):
    assert newest_bars(warehouse.bars(), universe, 5, FRIDAY).isEmpty()
    assert newest_bars(stocked.bars(), universe_of(spark, []), 5, FRIDAY).isEmpty()
