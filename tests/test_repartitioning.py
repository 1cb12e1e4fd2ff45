"""A table that gets other partitions keeps its rows, and every job goes on from where it was."""

from dataclasses import replace
from datetime import date

import pytest

from barwarden import cli
from barwarden.operators.selection import universe_of
from barwarden.plans.repartitioning import repartition_bars
from barwarden.plans.table_audit import audit_incrementally, audit_table
from barwarden.storage.folders import StagedVersion
from barwarden.storage.layout import Grain
from barwarden.storage.lookback import newest_bars
from barwarden.streaming.ingest import BarIngest
from tests.comparison import assert_same_table
from tests.frames import (
    CLOCK,
    FRIDAY,
    get_bucket,
    column,
    make_df,
    history,
    last_written_partitions,
    make_raw_df,
)

OLD_DATE = date(2022, 6, 1)


@pytest.fixture
def coarse(spark, warehouse):
    coarse = replace(warehouse, grain=Grain.YEAR, buckets=1)
    coarse.bars().upsert(
        make_df(
            spark,
            history("A", [1, 2]) + history("B", [3, 0]) + history("C", [4], OLD_DATE),
        )
    )
    return coarse


def test_upsert_after_repartition_rewrites_only_affected_bucket(spark, coarse):
    table = coarse.bars()
    rows_before = table.read().toArrow()
    old_version = table.version()
    assert (
        cli.main(["repartition", "--warehouse", coarse.location, "--to-buckets", "64"])
        == cli.OK
    )
    assert_same_table(table.read(), rows_before)
    assert table.obsolete_folders() == [f"{table.location}/{old_version}"]
    table.upsert(make_df(spark, history("A", [5, 6])))
    assert last_written_partitions(table) == [("2024-01-01", get_bucket(table, "A"))]
    assert column(table.contents().scan(last_written_partitions(table)), "close") == [
        5,
        6,
    ]


def test_failed_or_noop_repartition_leaves_table_unchanged(coarse, monkeypatch):
    def fail_publish(staged_version):
        raise OSError("stopped")

    contents_before = coarse.bars().contents()
    repartition_bars(coarse, CLOCK, Grain.YEAR)
    with pytest.raises(ValueError, match="at least one bucket"):
        repartition_bars(coarse, CLOCK, buckets=0)
    monkeypatch.setattr(StagedVersion, "publish", fail_publish)
    with pytest.raises(OSError, match="stopped"):
        repartition_bars(coarse, CLOCK, buckets=4)
    assert coarse.bars().contents() == contents_before


def test_stale_partition_counts_do_not_affect_reads_or_audits(spark, coarse):
    table = coarse.bars()
    audit_before = audit_incrementally(coarse, CLOCK.as_of)
    repartition_bars(coarse, CLOCK, Grain.MONTH, 4)
    latest_bars = newest_bars(
        table, universe_of(spark, "AC"), 1, CLOCK.as_of, counts=coarse.audit_counts
    )
    assert column(latest_bars, "close") == [2, 4]
    assert (
        audit_incrementally(coarse, CLOCK.as_of)
        == audit_before
        == audit_table(spark, table.location, CLOCK.as_of)
    )


def test_incremental_load_preserves_and_updates_forward_fills_after_repartition(
    spark, warehouse
):
    ingest = BarIngest(replace(warehouse, grain=Grain.YEAR, buckets=1), CLOCK)
    ingest.apply(
        make_raw_df(
            spark,
            history("A", [10], OLD_DATE)
            + history("A", [None])
            + history("B", [7], OLD_DATE),
        )
    )
    repartition_bars(warehouse, CLOCK, Grain.MONTH, 64)
    ingest.apply(make_raw_df(spark, history("A", [11], OLD_DATE, delivery_id=2)))
    ingest.apply(make_raw_df(spark, history("B", [None], FRIDAY, delivery_id=3)))
    assert column(ingest.table.read(), "close") == [11, 11, 7, 7]


def test_register_rejects_catalog_table_with_stale_partitioning(spark, coarse):
    coarse.bars().register("repartitioned_bars")
    repartition_bars(coarse, CLOCK, Grain.MONTH)
    with pytest.raises(ValueError, match="other partitions"):
        coarse.bars().register("repartitioned_bars")
    spark.sql("DROP TABLE repartitioned_bars")
    coarse.bars().register("repartitioned_bars")
    assert column(spark.table("repartitioned_bars"), "close") == [1, 2, 3, 0, 4]
