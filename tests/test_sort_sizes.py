"""Tests that loads limit the number of sorts and the rows sorted per task, so large loads do not spill."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from barwarden.operators.cleaning import fill_forward
from barwarden.schemas import BARS, KEY
from barwarden.session import default_settings
from barwarden.storage.layout import BatchSize, Layout
from barwarden.storage.tables import KeyedTable
from barwarden.streaming.feeds import stream_archive, replay
from barwarden.streaming.ingest import INGESTED_BARS, BarIngest
from tests.frames import CLOCK, column, make_df, history, make_raw_df

SPLIT = "spark.sql.files.maxPartitionBytes"
OPEN_COST = "spark.sql.files.openCostInBytes"


def test_replay_splits_archive_into_batches_without_sorting(spark, monkeypatch, capsys):
    original_parquet = DataFrameWriter.parquet
    runs = []

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        assert "Sort" not in capsys.readouterr().out
        assert "partitionBy" not in kwargs
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    replay(spark.range(30), "id", runs.append)
    assert len(runs) == 3


def test_replay_skips_empty_batches(spark):
    runs = []
    replay(spark.range(1), "id", runs.append)
    replay(spark.range(0), "id", runs.append)
    assert len(runs) == 1
    assert stream_archive(spark.range(0), "id").isStreaming


def test_deduplication_and_forward_fill_share_one_sort(spark, warehouse, write_plans):
    BarIngest(warehouse, CLOCK).apply(
        make_raw_df(spark, history("A", [1, None]) + history("A", [9]))
    )
    assert [plan.count("Sort [") for plan in write_plans] == [1]
    assert column(warehouse.bars().read(), "close") == [1, 1]


def test_forward_fill_resets_at_restart_flag(spark):
    closes = [1.0, None, None, None, 2.0, 3.0, None]
    rows = [
        ("A", date(2024, 1, 1) + timedelta(day), close, day in (2, 5))
        for day, close in enumerate(closes)
    ]
    bars = spark.createDataFrame(
        rows, "ticker string, date date, close double, is_first boolean"
    )
    assert column(fill_forward(bars, ["close"], restart="is_first"), "close") == [
        1,
        1,
        None,
        None,
        2,
        3,
        3,
    ]


def test_summaries_hash_aggregate_bars_before_collecting_periods(
    spark, warehouse, monkeypatch, capsys
):
    original_rewrite = KeyedTable.rewrite

    def explain_and_rewrite(table, base, rows, partitions):
        rows.explain()
        original_rewrite(table, base, rows, partitions)

    monkeypatch.setattr(KeyedTable, "rewrite", explain_and_rewrite)
    BarIngest(warehouse, CLOCK).apply(make_raw_df(spark, history("A", [1, None])))
    *_, innermost_aggregate = (
        line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line
    )
    assert "- HashAggregate(" in innermost_aggregate


def test_wider_rows_are_repartitioned_across_more_tasks(spark):
    bars = make_df(spark, history("A", [1, 2]))
    size = BatchSize(n_rows=4_000_000, n_periods=1)
    task_counts = [
        Layout(schema, buckets=2).dealt(bars, size).rdd.getNumPartitions()
        for schema in (BARS, INGESTED_BARS)
    ]
    assert task_counts == [4, 8]


def test_large_partition_is_rewritten_by_multiple_tasks_even_with_one_core(
    spark, warehouse
):
    table = replace(warehouse, buckets=1).bars()
    price_exprs = (
        f"rand({seed}) AS {name}"
        for seed, name in enumerate(["open", "high", "low", "close", "dividend"])
    )
    bars = spark.range(600_000, numPartitions=4).selectExpr(
        "string(id) ticker", "DATE '2024-03-01' date", *price_exprs
    )
    table.for_dealt(BatchSize(600_000, 1)).upsert(bars)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        batch = table.upsert(make_df(spark, history("A", [1])))
    assert len(set(table.read().inputFiles()) - set(batch.rows.inputFiles())) > 1
    assert (
        table.read().count() == table.read().select(*KEY).distinct().count() == 600_001
    )
    assert spark.conf.get(SPLIT, None) is None


def test_default_settings_preserve_user_config_and_are_unset_on_error(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "1m")
    with pytest.raises(OSError, match="stopped"), default_settings(
        session, {SPLIT: "16m", OPEN_COST: "1k"}
    ):
        assert [session.conf.get(key) for key in (SPLIT, OPEN_COST)] == ["1m", "1k"]
        raise OSError("stopped")
    assert [session.conf.get(key, None) for key in (SPLIT, OPEN_COST)] == ["1m", None]
