"""Tests for shuffle counts in streaming ingestion and the correctness of its large-batch code paths."""

from dataclasses import replace

from barwarden.profiles import SHIPPED
from barwarden.queries import streams_sql
from barwarden.sources.dataset import Dataset
from barwarden.storage import layout, tables
from barwarden.streaming import ingest
from tests.comparison import assert_same_table, run_sql
from tests.frames import CLOCK, column, history, make_raw_df


def test_bars_materialized_for_alerts_are_not_reshuffled(spark, warehouse, write_plans):
    job = ingest.BarIngest(warehouse, CLOCK, SHIPPED.cleaning)
    job.apply(make_raw_df(spark, history("A", [1, None, 9])))
    assert [plan.count("Exchange hashpartitioning") for plan in write_plans] == [0]
    assert column(job.table.read(), "close") == [1, 1, 9]
    assert column(job.alerts.read(), "close") == [9]


def test_large_batch_code_paths_match_full_reload(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(ingest, "_MAX_ROWS_PER_TICKER", 15)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(layout, "_ROWS_PER_TASK", 300)
    raw_df = Dataset(spark, awkward_dir)["raw_bars"]
    job = ingest.BarIngest(
        replace(warehouse, grain=layout.Grain.YEAR, buckets=2), CLOCK, SHIPPED.cleaning
    )
    for batch_id in range(3):
        job.apply(raw_df.where(f"pmod(ingest_seq, 3) = {batch_id}"))
    assert_same_table(
        warehouse.bars().read(), run_sql(streams_sql.STREAM_INGEST, awkward_dir)
    )
    assert_same_table(
        job.alerts.read(), run_sql(streams_sql.STREAM_MOVE_ALERTS, awkward_dir)
    )
    assert_same_table(
        job.corrected_closes(),
        run_sql(streams_sql.STREAM_LATE_CORRECTIONS, awkward_dir),
    )


def test_micro_batch_write_shuffles_once(spark, warehouse, write_plans):
    ingest.BarIngest(warehouse, CLOCK).apply(
        make_raw_df(spark, history("A", [1, None]) + history("A", [9]))
    )
    assert [plan.count("Exchange hashpartitioning") for plan in write_plans] == [1]
    assert column(warehouse.bars().read(), "close") == [1, 1]
