"""Tests for batch job outputs and failure handling."""

from dataclasses import astuple, replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barwarden.clock import DateRange
from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators.selection import universe_of
from barwarden.plans.backfill import backfill
from barwarden.plans.catch_up import CatchUpJob
from barwarden.plans.daily import DailyJob
from barwarden.plans.publication import publish_trusted, record_verdicts
from barwarden.plans.rebasing import rebase_bars
from barwarden.plans.recovery_drill import run_recovery_drill
from barwarden.plans.table_audit import audit_incrementally, audit_table
from barwarden.plans.table_repair import repair_bars
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import GUIDE
from barwarden.queries import jobs
from barwarden.schemas import BARS, DELIVERIES, EXTENDED_BARS
from barwarden.sources.dataset import Dataset
from barwarden.sources.files import FileSource
from barwarden.storage.folders import StagedVersion
from barwarden.storage.tables import KeyedTable
from tests.comparison import assert_same_table
from tests.frames import (
    CLOCK,
    FRIDAY,
    get_bucket,
    collect_by_ticker,
    column,
    corrupt_partitions,
    make_df,
    history,
    last_written_partitions,
    make_raw_df,
)


@pytest.fixture
def job(spark, tmp_path, warehouse):
    rows = (
        history("GOOD", [10, None, 11])
        + history("GOOD", [99])
        + history("BAD", [10, 0])
        + history("OTHER", [1])
    )
    make_raw_df(spark, rows).write.parquet(str(tmp_path / "raw"))
    return DailyJob(
        FileSource(str(tmp_path / "raw")),
        universe_of(spark, ["GOOD", "BAD", "STORED"]),
        warehouse,
        CLOCK,
    )


def without_input(job):
    return replace(job, source=FileSource(job.warehouse.folder("nothing").path))


def test_run_checks_table_quality_and_writes_audit_record(spark, job):
    job.table.upsert(make_df(spark, history("STORED", [5])))
    result = job.run()
    assert column(result.quality, "passed", ["ticker"]) == [False, True, True]
    assert collect_by_ticker(result.cleaning)["GOOD"].dupes_removed == 1
    assert column(job.table.read(), "close") == [10, 0, 10, 10, 11, 5]
    (run,) = job.warehouse.audit_trail.read().collect()
    assert (run.run_no, run.status, run.started_at, run.error) == (
        1,
        "ok",
        CLOCK.now,
        None,
    )
    assert (
        run.tickers_requested,
        run.tickers_loaded,
        run.rows_loaded,
        run.tickers_passed,
    ) == (3, 2, 5, 2)
    assert {"extract", "load", "cleaning_report", "grade"} <= run.stage_seconds.keys()
    assert run.seconds >= sum(run.stage_seconds.values())


def test_counts_use_write_metrics_without_rereading_output(job, monkeypatch):
    original_keep_report = Warehouse.keep_report

    def save_and_corrupt_report(warehouse, name, *args):
        report = original_keep_report(warehouse, name, *args)
        table = KeyedTable(warehouse.spark, warehouse.folder(name).path)
        corrupt_partitions(table, table.contents().homes)
        return report

    monkeypatch.setattr(Warehouse, "keep_report", save_and_corrupt_report)
    monkeypatch.setattr(
        type(job.universe),
        "count",
        lambda _: pytest.fail("a job was started just to count"),
    )
    job.load()
    job.run()
    runs_df = job.warehouse.audit_trail.read().orderBy("run_no")
    assert runs_df.select(
        "rows_loaded", "tickers_loaded", "tickers_passed"
    ).collect() == [(5, None, None), (5, 2, 1)]


def test_date_range_and_profile_are_configurable(job):
    result = replace(job, profile=GUIDE, dates=DateRange(FRIDAY, CLOCK.as_of)).run()
    assert column(job.table.read(), "close") == [0, 11]
    assert result.audit.errors["positive_closes"] == 1
    assert result.audit.warnings == {"has_rows": 0, "ticker_count": 1}


def test_failed_run_records_error_raises_and_leaves_table_unchanged(spark, job):
    job.table.upsert(make_df(spark, history("STORED", [5])))
    with pytest.raises(AnalysisException):
        without_input(job).run()
    (run,) = job.warehouse.audit_trail.read().collect()
    assert (run.status, run.rows_loaded) == ("failed", None)
    assert "nothing" in run.error
    assert column(job.table.read(), "close") == [5]


def test_recovery_drill_leaves_unpublished_files(spark, job):
    job.table.upsert(make_df(spark, history("STORED", [5])))
    run_recovery_drill(job)
    assert column(job.table.read(), "close") == [10, 0, 10, 10, 11, 5]
    assert column(job.warehouse.audit_trail.read(), "status", ["run_no"]) == [
        "failed",
        "ok",
    ]
    assert column(job.warehouse.audit_trail.read(), "rows_loaded", ["run_no"]) == [
        None,
        5,
    ]
    (unpublished_dir,) = (
        path
        for path in Path(job.table.location).iterdir()
        if not (path / "_PUBLISHED").exists()
    )
    assert any(unpublished_dir.rglob("*.parquet"))


def test_audit_trail_records_failure_between_successful_runs(spark, sample_dir):
    first_run, failed_run, third_run = (
        jobs.run_audit(spark, sample_dir).orderBy("run_no").collect()
    )
    assert [run[:2] for run in (first_run, failed_run, third_run)] == [
        (1, "ok"),
        (2, "failed"),
        (3, "ok"),
    ]
    assert first_run[2:7] == third_run[2:7]
    assert first_run.rows_loaded > 0
    assert failed_run[2:6] == (None,) * 4
    assert failed_run.error


def test_table_is_audited_even_if_load_fails(job):
    result = without_input(job).run_and_verify()
    assert isinstance(result.error, AnalysisException)
    assert result.audit.errors["has_tickers"] == 1


def test_start_up_loads_once_then_only_validates(job):
    assert job.start_up().loaded
    files_before = set(job.table.read().inputFiles())
    restart_result = without_input(job).start_up()
    assert not restart_result.loaded
    assert restart_result.quality.count() == 3
    assert not restart_result.audit.passed
    assert set(job.table.read().inputFiles()) == files_before


def test_backfill_inserts_missing_sessions_without_overwriting_closes(spark, job):
    job.table.upsert(make_df(spark, history("GOOD", [7, 7, None], date(2024, 3, 7))))
    gaps_df = backfill(
        replace(job, universe=universe_of(spark, ["GOOD"])), ExchangeCalendar()
    )
    assert gaps_df.collect() == [("GOOD", date(2024, 3, 7), date(2024, 3, 9), 2, 1)]
    assert column(job.table.read(), "close") == [7, 7, None, 11]


def test_backfill_does_not_broadcast_missing_sessions(spark, job, monkeypatch, capsys):
    original_upsert = KeyedTable.upsert

    def explain_and_upsert(table, rows, notes):
        rows.explain()
        return original_upsert(table, rows, notes)

    monkeypatch.setattr(KeyedTable, "upsert", explain_and_upsert)
    assert column(backfill(job, ExchangeCalendar()), "n_recovered", ["ticker"]) == [
        2,
        2,
        0,
    ]
    (join_line,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [" in line and "date#" in line
    )
    assert "SortMergeJoin" in join_line


def test_audit_resolves_table_names_and_handles_unreadable_tables(
    spark, tmp_path, warehouse
):
    make_df(spark, history("A", [1, None])).createOrReplaceTempView("named_bars")
    assert audit_table(spark, "named_bars", FRIDAY).passed
    assert (
        audit_table(spark, "named_bars", FRIDAY - timedelta(1)).errors[
            "no_future_dates"
        ]
        == 1
    )
    assert audit_table(spark, "no_such_table", FRIDAY).errors == {"table_exists": 1}
    warehouse.bars().upsert(spark.table("named_bars"))
    # Simulate a corrupt data file.
    next(Path(warehouse.location).rglob("*.parquet")).write_text("not parquet")
    assert (
        audit_table(spark, warehouse.bars().location, FRIDAY).errors["table_readable"]
        == 1
    )


def test_incremental_audit_matches_full_audit_after_upserts_and_deletes(
    spark, warehouse
):
    table = warehouse.bars()

    def get_verified_counts(as_of=FRIDAY):
        audit = audit_incrementally(warehouse, as_of)
        assert audit == audit_table(spark, table.location, as_of)
        return audit.counts and astuple(audit.counts)

    assert get_verified_counts() is None
    table.upsert(
        make_df(
            spark,
            history("A", [0, *[1] * 29]) + history("GONE", [-1], date(2023, 5, 2)),
        )
    )
    # Simulate a duplicate key by copying a data file, bypassing the table API.
    data_file = next(Path(table.location).glob("*/period=2023-05-01/*/*.parquet"))
    data_file.with_stem("copy").write_bytes(data_file.read_bytes())
    assert get_verified_counts() == (32, 2, 0, 3, 1)
    table.upsert(make_df(spark, history("B", [1, 1], date(2024, 4, 1))))
    assert get_verified_counts(date(2024, 3, 7)) == (34, 3, 3, 3, 1)
    table.remove(table.read().where("close <= 0"), make_df(spark, []))
    assert get_verified_counts(date(2024, 3, 31)) == (31, 2, 1, 0, 0)


def test_incremental_audit_after_append_scans_only_rewritten_partition(
    spark, warehouse
):
    table = warehouse.bars()
    table.upsert(
        make_df(
            spark,
            [
                bar
                for ticker in "ABC"
                for bar in history(ticker, [0, *[1] * 39], date(2024, 2, 29))
            ],
        )
    )
    audit_incrementally(warehouse, FRIDAY)
    corrupt_partitions(table, table.contents().homes)
    table.upsert(make_df(spark, history("A", [1])))
    assert astuple(audit_incrementally(warehouse, FRIDAY).counts) == (121, 3, 0, 3, 0)
    assert last_written_partitions(
        KeyedTable(spark, warehouse.folder("audit_counts").path)
    ) == last_written_partitions(table)
    assert not audit_table(spark, table.location, FRIDAY).passed


def test_repair_preserves_table_schema(spark, warehouse):
    warehouse.bars().upsert(make_df(spark, history("A", [1, 0])))
    assert repair_bars(warehouse, make_raw_df(spark, history("A", [2])), CLOCK).passed
    assert warehouse.bars().contents().layout.schema == BARS


def test_rebase_rescales_full_history_in_affected_buckets_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    table = warehouse.bars(EXTENDED_BARS)
    pre_split_rows = history("SPLIT", [80], date(2023, 5, 2), open=None) + history(
        "SPLIT", [100] * 6 + [None], open=90
    )
    table.upsert(
        make_df(
            spark, [{**bar, "adj_close": 7} for bar in pre_split_rows], EXTENDED_BARS
        )
    )
    table.upsert(
        make_df(spark, history("FEW", [100] * 4) + history("CORRECTED", [100] * 5))
    )
    incoming_rows = (
        history("SPLIT", [50] * 4 + [51, 0, 49])
        + history("FEW", [50] * 4)
        + history("CORRECTED", [100] * 4 + [1])
    )
    raw_df = make_raw_df(
        spark, history("SPLIT", [9] * 7, delivery_id=0) + incoming_rows
    )
    original_publish = StagedVersion.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StagedVersion,
            "publish",
            lambda staged: (
                1 / 0 if "/bars/" in staged.folder.path else original_publish(staged)
            ),
        )
        rebase_bars(warehouse, raw_df, CLOCK)

    assert rebase_bars(warehouse, raw_df, CLOCK).collect() == [("SPLIT", 0.5, 5)]
    assert {partition.bucket for partition in last_written_partitions(table)} == {
        get_bucket(table, "SPLIT")
    }
    rebased_df = table.read(tickers=["SPLIT"])
    assert column(rebased_df, "close") == [40, 50, 50, 50, 50, 51, 50, None]
    assert column(rebased_df, "open") == [None] + [45] * 7
    assert rebased_df.select(
        "adj_close", "volume", "updated_at"
    ).distinct().collect() == [(7, 1000, CLOCK.now)]
    assert table.read().where("ticker != 'SPLIT'").select(
        "close", "updated_at"
    ).distinct().collect() == [(100, None)]

    version_before = table.version()
    assert rebase_bars(warehouse, raw_df, CLOCK.days_later(1)).isEmpty()
    assert table.version() == version_before


def test_batched_catch_up_matches_sequential_runs(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    deliveries_df = dataset["deliveries"].where("delivery_id BETWEEN 2 AND 8")
    batched, sequential = (
        Warehouse(spark, str(tmp_path / name)) for name in ("together", "apart")
    )
    assert_same_table(
        CatchUpJob(dataset["raw_bars"], dataset["universe"], batched).run(
            deliveries_df
        ),
        CatchUpJob(
            dataset["raw_bars"], dataset["universe"], sequential, runs_per_pass=1
        )
        .run(deliveries_df)
        .toArrow(),
    )
    assert_same_table(batched.bars().read(), sequential.bars().read().toArrow())


def test_catch_up_continues_after_failed_delivery_and_loads_it_on_retry(
    spark, tmp_path, warehouse
):
    closes_by_delivery = {1: [1, 1, 1], 2: [2, 2], 3: [None]}
    rows = [
        bar
        for delivery_id, closes in closes_by_delivery.items()
        for bar in history("A", closes, delivery_id=delivery_id)
    ]
    make_raw_df(spark, rows).write.parquet(str(tmp_path / "raw"))
    # Simulate an unreadable delivery.
    failing_expr = F.expr("IF(delivery_id = 2, raise_error('damaged block'), open)")
    raw_df = spark.read.parquet(str(tmp_path / "raw")).withColumn("open", failing_expr)
    job = CatchUpJob(raw_df, universe_of(spark, "A"), warehouse)
    start_times = {
        delivery_id: datetime(2024, 3, 8 + delivery_id, 21)
        for delivery_id in closes_by_delivery
    }
    schedule = [
        {"delivery_id": key, "as_of": start.date(), "started_at": start}
        for key, start in start_times.items()
    ]

    runs_df = job.run(make_df(spark, schedule, DELIVERIES)).select(
        "delivery_id", "rows_inserted", "rows_replaced"
    )
    assert sorted(runs_df.collect()) == [(1, 3, 0), (2, None, None), (3, 0, 1)]
    assert column(warehouse.audit_trail.read(), "status", ["run_no"]) == [
        "ok",
        "failed",
        "ok",
    ]
    stored_df = warehouse.bars().read().orderBy("date").select("close", "updated_at")
    assert stored_df.collect() == [
        (1, start_times[1]),
        (1, start_times[1]),
        (None, start_times[3]),
    ]

    retry_job = replace(job, raw=spark.read.parquet(str(tmp_path / "raw")))
    assert column(
        retry_job.run(make_df(spark, schedule[:2], DELIVERIES)),
        "delivery_id",
        ["delivery_id"],
    ) == [2]
    assert column(
        retry_job.run(make_df(spark, schedule, DELIVERIES)),
        "delivery_id",
        ["delivery_id"],
    ) == [3]
    stored_df = warehouse.bars().read().orderBy("date").select("close", "updated_at")
    assert stored_df.collect() == [
        (1, start_times[1]),
        (2, start_times[2]),
        (None, start_times[3]),
    ]
    assert retry_job.run(make_df(spark, schedule, DELIVERIES)).isEmpty()


def test_republishing_excludes_newly_failing_ticker(spark, warehouse):
    bars_df = make_df(spark, history("A", [1, 1]) + history("B", [1, 1], CLOCK.as_of))
    universe = universe_of(spark, "AB")
    first_result = publish_trusted(bars_df, universe, warehouse, CLOCK)
    assert column(first_result.bars, "ticker") == list("AABB")
    second_result = publish_trusted(bars_df, universe, warehouse, CLOCK.days_later(1))
    assert column(spark.read.parquet(second_result.path), "ticker") == list("BB")
    assert second_result.withheld.select("ticker", "fresh").collect() == [("A", False)]
    assert warehouse.obsolete_folders() == [first_result.path]


def test_rerunning_quality_checks_overwrites_only_requested_date(spark, warehouse):
    bars_df = make_df(spark, history("A", [1]))
    monday = date(2024, 3, 11)
    tuesday = date(2024, 3, 12)
    record_verdicts(bars_df, universe_of(spark, "AB"), [monday, tuesday], warehouse)
    quality_df = record_verdicts(
        bars_df, universe_of(spark, "A"), [tuesday], warehouse
    ).select("as_of", "ticker", "passed")
    assert sorted(quality_df.collect()) == [
        (monday, "A", True),
        (monday, "B", False),
        (tuesday, "A", False),
    ]


def test_guide_load_deduplicates_single_file_in_parallel(job, write_plans):
    replace(job, profile=GUIDE).load()
    assert [plan.count("FileScan") for plan in write_plans] == [3]
    assert column(job.table.read(), "close") == [10, 0, 10, 10, 11]
