"""Tests that workspace cleanup deletes only intermediate results that are no longer needed."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barwarden import cli
from barwarden.schemas import RAW_BARS
from barwarden.storage.workspace import (
    CHECKPOINT_SETTING,
    materialise,
    scratch,
    get_work_folder,
)
from barwarden.streaming.feeds import read_parquet_stream
from barwarden.streaming.ingest import BarIngest
from tests.frames import CLOCK, column, history, make_raw_df


@pytest.fixture
def shared(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shared")
    original_dir = spark.conf.get(CHECKPOINT_SETTING)
    (folder / "foreign").touch()
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(CHECKPOINT_SETTING, str(folder))
    yield folder
    spark.conf.set(CHECKPOINT_SETTING, original_dir)
    spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


def labels(folder):
    return sorted(path.name.partition("-")[0] for path in folder.iterdir())


def test_scratch_deletes_only_results_in_its_scope(spark, shared):
    existing_df = materialise(spark.range(1), "earlier")
    root_folder = get_work_folder(spark)
    with scratch(spark):
        outer_df = materialise(spark.range(2), "outer")
        with scratch(spark):
            result_df = materialise(
                materialise(outer_df.union(existing_df), "inner"), "result", root_folder
            )
        assert [
            name.partition("-")[0] for (name,) in get_work_folder(spark).glob("*")
        ] == ["outer"]
    assert labels(shared) == ["earlier", "foreign", "result"]
    assert result_df.count() == 3


def test_scratch_cleans_up_on_failure_and_propagates_error(spark, shared):
    with pytest.raises(KeyError), scratch(spark):
        materialise(spark.range(1), "partial")
        raise KeyError
    assert labels(shared) == ["foreign"]
    assert get_work_folder(spark).path == str(shared)


def test_scratch_preserves_results_from_other_threads(spark, shared):
    with ThreadPoolExecutor(1) as pool, scratch(spark):
        other_thread_df = pool.submit(materialise, spark.range(2), "theirs").result()
    assert other_thread_df.count() == 2


def test_streaming_ingest_cleans_up_intermediate_results(
    spark, shared, warehouse, tmp_path
):
    for ticker in "AB":
        make_raw_df(spark, history(ticker, [1, None])).coalesce(1).write.parquet(
            str(tmp_path / "feed" / ticker)
        )
    BarIngest(warehouse, CLOCK).run(
        read_parquet_stream(spark, str(tmp_path / "feed"), RAW_BARS, files_per_batch=1)
    )
    assert labels(shared) == ["foreign"]
    assert column(warehouse.bars().read(), "close") == [1] * 4


def test_cli_run_cleans_up_intermediate_results_and_preserves_warehouse(
    shared, warehouse, tmp_path
):
    (tmp_path / "A.csv").write_text("Date,Close\n2024-03-08,5\ncut off\n")
    input_args = [
        "--input",
        str(tmp_path / "A.csv"),
        "--format",
        "csv",
        "--tickers",
        "A",
    ]
    assert (
        cli.main(
            [
                "run",
                *input_args,
                "--warehouse",
                warehouse.location,
                "--now",
                CLOCK.now.isoformat(),
            ]
        )
        == cli.OK
    )
    assert labels(shared) == ["foreign"]
    assert column(warehouse.bars().read(), "close") == [5]
    assert warehouse.rejected_records().read().count() == 1
