"""Tests for keyed tables, snapshots and the shared workspace, including interrupted writes."""

import json
import math
import shutil
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwarden.operators.selection import universe_of
from barwarden.schemas import BARS, EXTENDED_BARS
from barwarden.storage import tables, workspace
from barwarden.storage.folders import ConcurrentWriteError, StagedVersion, Folder
from barwarden.storage.layout import Grain, Layout
from barwarden.storage.snapshots import back_up, restore
from barwarden.storage.tables import KeyedTable
from tests.frames import (
    get_bucket,
    column,
    corrupt_partitions,
    make_df,
    last_written_partitions,
)

OLD = date(2022, 12, 30)
MIDDLE = date(2023, 6, 1)
NEW = date(2024, 1, 2)


def bars(spark, *rows):
    return make_df(
        spark,
        [
            {"ticker": ticker, "date": day, "close": close}
            for ticker, day, close in rows
        ],
    )


def content(table):
    return sorted(table.read().select("ticker", "date", "close").collect())


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "bars"))
    table.upsert(bars(spark, ("A", OLD, 1), ("A", NEW, 2), ("B", NEW, 3)))
    return table


def test_create_makes_empty_table_with_schema(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "bars"))
    assert not table.exists()
    table.create()
    assert table.exists()
    assert table.read().dtypes == make_df(spark, []).dtypes
    assert table.read().isEmpty()


def test_repeated_create_and_empty_or_null_key_upserts_are_noops(spark, table):
    files = set(table.read().inputFiles())
    table.create()
    table.upsert(bars(spark))
    table.upsert(bars(spark, (None, NEW, 1), ("A", None, 1)))
    assert set(table.read().inputFiles()) == files


def test_upsert_replaces_full_rows_without_rewriting_other_periods(spark, table):
    unaffected_files = table.read(before=MIDDLE).inputFiles()
    table.upsert(bars(spark, ("A", NEW, None), ("C", MIDDLE, 4)))
    assert content(table) == [
        ("A", OLD, 1),
        ("A", NEW, None),
        ("B", NEW, 3),
        ("C", MIDDLE, 4),
    ]
    assert set(unaffected_files) < set(table.read().inputFiles())


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    grain=st.sampled_from(Grain),
    buckets=st.sampled_from([1, 3, 8]),
    batches=st.lists(
        st.dictionaries(
            st.tuples(st.sampled_from("AB"), st.sampled_from([OLD, MIDDLE, NEW])),
            st.integers(0, 9),
        ),
        min_size=2,
        max_size=4,
    ),
)
def test_upsert_matches_dict_update_semantics(spark, grain, buckets, batches):
    table = KeyedTable(
        spark,
        workspace.new_temp_folder(spark, "bars").path,
        Layout(BARS, grain=grain, buckets=buckets),
    )
    expected = {}
    for batch in batches:
        table.upsert(bars(spark, *((*key, close) for key, close in batch.items())))
        expected |= batch
    assert content(table) == sorted((*key, close) for key, close in expected.items())


def test_upsert_deduplicates_keeping_last_row_by_position_or_order_column(spark, table):
    batch_df = bars(spark, ("A", NEW, 8), ("A", NEW, 9)).union(
        bars(spark, ("A", NEW, 7), ("A", NEW, None))
    )
    assert table.upsert(batch_df).n_rows == 1
    assert column(table.read(), "close") == [1, None, 3]
    table.upsert(batch_df, order="close")
    assert column(table.read(), "close") == [1, 9, 3]


@pytest.fixture
def market(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "market"))
    table.upsert(
        bars(
            spark,
            *((f"T{i}", day, 1) for i in range(200) for day in (OLD, MIDDLE, NEW)),
        )
    )
    return table


def test_single_ticker_upsert_reads_and_rewrites_only_its_bucket(spark, market):
    bucket = get_bucket(market, "T7")
    before = market.contents()
    n_bucket_rows = before.scan(before.partitions(buckets=[bucket])).count()
    corrupt_partitions(
        market, (partition for partition in before.homes if partition.bucket != bucket)
    )
    assert (
        market.upsert(
            bars(spark, *(("T7", day, 2) for day in (OLD, MIDDLE, NEW)))
        ).n_rows
        == 3
    )
    assert last_written_partitions(market) == before.partitions(buckets=[bucket])
    assert (
        spark.read.parquet(f"{market.location}/{market.version()}").count()
        == n_bucket_rows
        < 600 / 4
    )
    assert column(market.read(tickers=["T7"]), "close") == [2, 2, 2]
    assert column(
        market.read(since=NEW, tickers=universe_of(spark, ["T7", "T7"])), "close"
    ) == [2]


def test_upsert_writes_one_file_per_partition_regardless_of_input_partitioning(
    spark, market
):
    market.upsert(market.read().repartition(8))
    assert len(market.read().inputFiles()) == len(market.contents().homes) == 3 * 8


def test_upsert_falls_back_to_shuffle_join_above_broadcast_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 1)
    table.upsert(
        bars(
            spark,
            ("A", NEW, 5),
            ("A", date(2024, 1, 3), 6),
            ("A", date(2022, 12, 29), 0),
        )
    )
    assert column(table.read(), "close") == [0, 1, 5, 6, 3]


@pytest.mark.parametrize(
    "settings",
    [{"buckets": 0}, {"key": ("date",), "buckets": 2}, {"time_column": "updated_at"}],
)
def test_layout_rejects_invalid_partition_settings(settings):
    with pytest.raises(ValueError):
        Layout(BARS, **settings)


def test_single_row_upsert_writes_only_its_month_partition(spark, table):
    existing_files = set(table.read().inputFiles())
    table.upsert(bars(spark, ("A", date(2024, 2, 1), 4)))
    (new_file,) = set(table.read().inputFiles()) - existing_files
    assert spark.read.parquet(new_file).count() == 1


def test_small_upsert_does_not_shuffle_existing_rows(spark, table, monkeypatch, capsys):
    written_dfs, write_files = [], table.write_files
    monkeypatch.setattr(
        table,
        "write_files",
        lambda df, *args: written_dfs.append(df) or write_files(df, *args),
    )
    table.upsert(bars(spark, ("A", NEW, 5)))
    _, unchanged_df = written_dfs
    unchanged_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert content(table) == [("A", OLD, 1), ("A", NEW, 5), ("B", NEW, 3)]


def test_read_and_upsert_do_not_list_previous_versions(spark, table, monkeypatch):
    listed, glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: listed.append(folder.path) or glob(folder, pattern),
    )
    table.upsert(table.read_partitions_of(table.read(since=NEW)))
    assert listed == [f"{table.location}/{table.version()}"]


@pytest.mark.parametrize("notes_homes", [False, True])
def test_legacy_table_format_supports_read_and_upsert(spark, tmp_path, notes_homes):
    unbucketed = KeyedTable(spark, str(tmp_path), Layout(BARS))
    unbucketed.upsert(bars(spark, ("A", OLD, 1), ("A", NEW, 2), ("B", NEW, 3)))
    manifest = (
        {"homes": dict.fromkeys(unbucketed.periods(), unbucketed.version())}
        if notes_homes
        else {}
    )
    staged = StagedVersion(Folder(spark, str(tmp_path)), unbucketed.version())
    staged.folder.write_text(
        "_layout.json",
        json.dumps({"grain": "month", "schema": BARS.jsonValue(), **manifest}),
    )
    staged.publish()
    table = KeyedTable(spark, str(tmp_path))
    table.upsert(bars(spark, ("A", NEW, 9)))
    assert column(table.read(), "close") == [1, 9, 3]
    assert column(table.read(tickers=["B"]), "close") == [3]


def test_date_filters_prune_partitions(table):
    assert column(table.read(since=NEW), "close") == [2, 3]
    assert all("period=2024" in path for path in table.read(since=NEW).inputFiles())
    assert column(table.read(since=OLD, before=NEW), "close") == [1]


def test_read_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.upsert(bars(spark, ("A", NEW, 9)))
    assert column(snapshot_df, "close") == [1, 2, 3]


@pytest.mark.parametrize("steps_done", [1, 2, "all but publishing"])
def test_interrupted_upsert_is_atomic_and_retryable(
    spark, table, monkeypatch, steps_done
):
    before = content(table)
    batch_df = bars(spark, ("A", NEW, 9))
    writes = []
    write_files = table.write_files

    def fail(*_):
        raise OSError("stopped")

    def write_then_fail(*args):
        writes.append(write_files(*args))
        if len(writes) == steps_done:
            fail()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "write_files", write_then_fail)
        patch.setattr(StagedVersion, "publish", fail)
        table.upsert(batch_df)
    reopened = KeyedTable(spark, table.location)
    assert content(reopened) == before
    reopened.upsert(batch_df)
    assert content(reopened) == [("A", OLD, 1), ("A", NEW, 9), ("B", NEW, 3)]


def test_task_failure_preserves_existing_rows(table):
    before = content(table)
    failing_df = table.read().withColumn(
        "close", F.expr("IF(ticker = 'B', raise_error('task lost'), 0)")
    )
    with pytest.raises(Exception, match="task lost"):
        table.upsert(failing_df)
    assert content(table) == before


def test_concurrent_write_is_rejected(spark, table, monkeypatch):
    write_files = table.write_files

    def write_with_concurrent_upsert(*args):
        write_files(*args)
        KeyedTable(spark, table.location).upsert(bars(spark, ("B", NEW, 7)))

    monkeypatch.setattr(table, "write_files", write_with_concurrent_upsert)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(bars(spark, ("A", NEW, 9)))
    assert column(table.read(), "close") == [1, 2, 7]


def test_stored_partitioning_and_schema_are_preserved_across_writers(spark, tmp_path):
    extended_table = KeyedTable(
        spark, str(tmp_path), Layout(EXTENDED_BARS, grain=Grain.YEAR, buckets=3)
    )
    extended_table.upsert(
        make_df(spark, [{"ticker": "A", "date": MIDDLE, "adj_close": 5}], EXTENDED_BARS)
    )
    KeyedTable(spark, str(tmp_path)).upsert(bars(spark, ("B", MIDDLE, 1)))
    assert extended_table.periods() == ["2023-01-01"]
    assert KeyedTable(spark, str(tmp_path)).contents().layout.buckets == 3
    assert column(extended_table.read(), "adj_close") == [5, None]


def test_replace_periods_with_empty_df_deletes_period_rows(spark, table):
    table.replace_periods(bars(spark), ["2024-01-01"])
    assert content(table) == [("A", OLD, 1)]


def test_removing_obsolete_folders_preserves_table_data(spark, table, tmp_path):
    table.upsert(bars(spark, ("A", NEW, 8)))
    table.upsert(bars(spark, ("A", NEW, 9)))
    obsolete = set(table.obsolete_folders())
    assert len(obsolete) == 2

    def ignore_obsolete(folder, names):
        return [name for name in names if f"{folder}/{name}" in obsolete]

    copy_path = shutil.copytree(
        table.location, tmp_path / "copy", ignore=ignore_obsolete
    )
    assert content(KeyedTable(spark, str(copy_path))) == content(table)
    assert KeyedTable(spark, str(copy_path)).obsolete_folders() == []


def test_register_updates_catalog_table_to_latest_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "the team's bars"))
    for batch in ([("A", NEW, 1)], [("A", NEW, 2), ("A", OLD, 3)]):
        table.upsert(bars(spark, *batch))
        table.register("registered_bars")
        assert sorted(
            spark.sql("SELECT ticker, date, close FROM registered_bars").collect()
        ) == content(table)


def test_backup_is_lossless_and_idempotent(spark, tmp_path):
    tickers = ["", " a ", '"', "a,b", "\\", '\\"', "x\ny", "x\r\ny", "\r"]
    tickers += ["#c", "ticker", "\ufeffb", "null", "\0", '""']
    closes = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    rows = [
        {
            "ticker": ticker,
            "date": date(1500 + i, 1, 1),
            "close": close,
            "volume": 2**63 - 1,
            "updated_at": timestamp,
        }
        for ticker in tickers
        for i, close in enumerate(closes)
        for timestamp in [datetime(2024, 3, 10, 2, 30, 0, i)]
    ]
    for _ in range(2):
        back_up(make_df(spark, rows), str(tmp_path / "backup"))
    restored_df = restore(spark, str(tmp_path / "backup"))
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, make_df(spark, rows).collect())
    )


def test_restoring_without_a_backup_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        restore(spark, str(tmp_path))


def test_temp_folder_uses_configured_checkpoint_dir(spark):
    assert workspace.new_temp_folder(spark, "work").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(mock_spark)
