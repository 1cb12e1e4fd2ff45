"""Test the CLI commands and their exit codes."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from barwarden import cli
from barwarden.plans.warehouse import Warehouse
from barwarden.schemas import BAR_UPDATES, DELIVERIES, EXTENDED_BARS
from barwarden.sources.dataset import Dataset
from barwarden.storage.tables import KeyedTable
from tests.frames import CLOCK, column, make_df, history, make_raw_df


@pytest.fixture
def raw(spark, tmp_path):
    make_raw_df(spark, history("GOOD", [10, 11]) + history("ZERO", [0])).write.parquet(
        str(tmp_path / "raw")
    )
    return str(tmp_path / "raw")


def run_cli(warehouse, command, *args):
    common_args = ["--warehouse", warehouse.location, "--now", "2024-03-11T16:30-04:00"]
    return cli.main([command, *common_args, *map(str, args)])


def test_run_exit_code_reports_table_readiness(warehouse, raw, capsys):
    assert (
        run_cli(warehouse, "run", "--input", raw, "--tickers", "GOOD", "ABSENT")
        == cli.OK
    )
    assert "1 of 2 tickers passed." in capsys.readouterr().out
    assert (
        run_cli(warehouse, "run", "--input", raw, "--tickers", "ZERO")
        == cli.EXIT_NOT_READY
    )
    assert column(warehouse.bars().read(), "updated_at") == [CLOCK.now] * 3


def test_failed_load_exits_with_failure_but_still_runs_audit(
    warehouse, tmp_path, capsys
):
    assert (
        run_cli(warehouse, "run", "--input", tmp_path / "nothing", "--tickers", "GOOD")
        == cli.EXIT_FAILURE
    )
    assert "has_tickers" in capsys.readouterr().out


def test_table_setup_failure_aborts_command(spark, raw, tmp_path, capsys):
    (tmp_path / "occupied").touch()
    assert (
        run_cli(
            Warehouse(spark, str(tmp_path / "occupied")),
            "run",
            "--input",
            raw,
            "--tickers",
            "GOOD",
        )
        == cli.EXIT_FAILURE
    )
    assert capsys.readouterr().out == ""


def test_backup_restores_into_another_warehouse(spark, warehouse, tmp_path):
    warehouse.bars(EXTENDED_BARS).upsert(
        make_df(spark, history("GOOD", [10, 11], adj_close=5), EXTENDED_BARS)
    )
    target = Warehouse(spark, str(tmp_path / "other"))
    assert run_cli(target, "audit") == cli.EXIT_NOT_READY
    assert run_cli(warehouse, "backup", "--folder", tmp_path / "backup") == cli.OK
    assert (
        run_cli(target, "restore", "--folder", tmp_path / "backup", "--grain", "day")
        == cli.OK
    )
    assert run_cli(target, "audit") == cli.OK
    assert target.bars().periods() == ["2024-03-07", "2024-03-08"]
    assert column(target.bars(EXTENDED_BARS).read(), "adj_close") == [5, 5]


def test_backup_of_missing_table_fails_without_writing_output(warehouse, tmp_path):
    assert (
        run_cli(warehouse, "backup", "--folder", tmp_path / "backup")
        == cli.EXIT_FAILURE
    )
    assert not (tmp_path / "backup").exists()


def test_incremental_commands_share_one_table(spark, warehouse, raw, tmp_path, capsys):
    update = {
        "update_id": 1,
        "ticker": "GOOD",
        "bar_time": datetime(2024, 3, 8),
        "close": "12.25",
    }
    make_df(spark, [update], BAR_UPDATES).write.parquet(str(tmp_path / "updates"))
    assert run_cli(warehouse, "ingest", "--input", raw, "--tickers", "GOOD") == cli.OK
    assert (
        run_cli(warehouse, "apply-updates", "--input", tmp_path / "updates") == cli.OK
    )
    assert run_cli(warehouse, "browse", "--tickers", "GOOD") == cli.OK
    assert "12.25" in capsys.readouterr().out
    assert run_cli(warehouse, "publish", "--tickers", "GOOD", "ZERO") == cli.OK
    assert column(spark.read.parquet(capsys.readouterr().out.strip()), "close") == [
        10,
        12.25,
    ]


def test_catch_up(spark, warehouse, raw, tmp_path):
    deliveries_path = str(tmp_path / "deliveries")
    schedule = [{"delivery_id": 1, "as_of": CLOCK.as_of, "started_at": CLOCK.now}]
    make_df(spark, schedule, DELIVERIES).write.parquet(deliveries_path)
    assert (
        run_cli(
            warehouse,
            "catch-up",
            "--input",
            raw,
            "--deliveries",
            deliveries_path,
            "--tickers",
            "GOOD",
        )
        == cli.OK
    )
    assert column(warehouse.bars().read(), "close") == [10, 11]


def test_gaps_are_backfilled_and_the_run_is_listed(spark, warehouse, raw, capsys):
    warehouse.bars().upsert(make_df(spark, history("GOOD", [None, None, 9])))
    assert (
        run_cli(warehouse, "fill-gaps", "--input", raw, "--tickers", "GOOD") == cli.OK
    )
    assert "1 of 2 missing sessions recovered." in capsys.readouterr().out
    assert run_cli(warehouse, "runs") == cli.OK
    assert "backfill" in capsys.readouterr().out


def test_ingest_alerts_and_monitor_report_price_jump(
    spark, warehouse, tmp_path, capsys
):
    make_raw_df(
        spark, history("JUMPY", [10, 37.5], received_at=datetime(2024, 3, 1))
    ).write.parquet(str(tmp_path / "in"))
    assert (
        run_cli(
            warehouse,
            "ingest",
            "--input",
            tmp_path / "in",
            "--tickers",
            "JUMPY",
            "--alerts",
        )
        == cli.OK
    )
    assert "37.5" in capsys.readouterr().out
    assert run_cli(warehouse, "monitor", "--input", tmp_path / "in") == cli.OK
    assert "JUMPY" in capsys.readouterr().out


def test_builtin_query_uses_now_option_and_does_not_overwrite_output(
    spark, sample_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    args = [
        "query",
        "integrity.future_dates",
        "--data",
        sample_dir,
        "--now",
        "2000-01-01",
        "--output",
        output_path,
    ]
    assert cli.main(args) == cli.OK
    assert (
        spark.read.parquet(output_path).count()
        == Dataset(spark, sample_dir)["stored_bars"].count()
    )
    assert cli.main(args) == cli.EXIT_FAILURE


def test_landing_folder_and_maintenance_commands(spark, warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "GOOD_1.csv").write_text("Date,Close\n2024-03-08,10\n")
    for command in ("load-folder", "watch-folder", "start"):
        assert (
            run_cli(warehouse, command, "--input", landing_dir, "--tickers", "GOOD")
            == cli.OK
        )
    assert (
        run_cli(warehouse, "grade", "--tickers", "GOOD", "--profile", "guide") == cli.OK
    )
    assert "Data not fresh" in capsys.readouterr().out
    assert run_cli(warehouse, "register", "--name", "landed_bars") == cli.OK
    assert column(spark.table("landed_bars"), "close") == [10]
    assert run_cli(warehouse, "obsolete") == cli.OK
    assert [path.split("/")[-2] for path in capsys.readouterr().out.splitlines()] == [
        "bars",
        "quality",
    ]


@pytest.mark.parametrize(
    ("options", "closes", "n_passed"),
    [
        ([], [90, 90, 30], 0),
        (["--adjusted"], [30, 30, 30], 1),
        (["--move-threshold", 0.7], [90, 90, 30], 1),
    ],
)
def test_split_passes_with_adjusted_prices_or_higher_threshold(
    spark, warehouse, tmp_path, capsys, options, closes, n_passed
):
    first, *rest = history("SPLIT", [90, 90, 30], adj_close=30)
    make_raw_df(spark, [{**first, "adj_close": None}, *rest]).write.parquet(
        str(tmp_path / "in")
    )
    assert (
        run_cli(
            warehouse, "run", "--input", tmp_path / "in", "--tickers", "SPLIT", *options
        )
        == cli.OK
    )
    assert f"{n_passed} of 1 tickers passed." in capsys.readouterr().out
    assert column(warehouse.bars().read(), "close") == closes


def test_interval_option_resamples_into_separate_table(warehouse, raw):
    assert (
        run_cli(
            warehouse, "run", "--input", raw, "--tickers", "GOOD", "--interval", "1wk"
        )
        == cli.OK
    )
    weekly_bars = (
        replace(warehouse, interval="1wk")
        .bars()
        .read()
        .select("date", "close", "volume")
    )
    assert weekly_bars.collect() == [(date(2024, 3, 4), 11, 2000)]
    assert not warehouse.bars().exists()
    assert (
        run_cli(
            warehouse, "run", "--input", raw, "--tickers", "GOOD", "--interval", "5d"
        )
        == cli.EXIT_FAILURE
    )


def test_midweek_start_date_reloads_full_week(warehouse, raw):
    options = [
        "--input",
        raw,
        "--tickers",
        "GOOD",
        "--interval",
        "1wk",
        "--start",
        "2024-03-08",
    ]
    assert run_cli(warehouse, "run", *options, "--buckets", 3) == cli.OK
    weekly_table = replace(warehouse, interval="1wk").bars()
    assert weekly_table.read().select("date", "volume").collect() == [
        (date(2024, 3, 4), 2000)
    ]
    assert weekly_table.contents().layout.buckets == 3


def test_run_reports_quarantined_rows(warehouse, tmp_path, capsys):
    # The truncated CSV row is synthetic test data.
    (tmp_path / "GOOD.csv").write_text("Date,Close\n2024-03-07\n2024-03-08,10\n")
    assert (
        run_cli(
            warehouse,
            "run",
            "--input",
            tmp_path / "GOOD.csv",
            "--format",
            "csv",
            "--tickers",
            "GOOD",
        )
        == cli.OK
    )
    assert "cell_count" in capsys.readouterr().out


def test_rebased_history_appears_in_latest_bars_and_passes_audit(
    spark, warehouse, raw, capsys
):
    warehouse.bars().upsert(make_df(spark, history("GOOD", [35, 37, 40, 44])))
    assert run_cli(warehouse, "rebase", "--input", raw, "--min-dates", 2) == cli.OK
    assert "0.25" in capsys.readouterr().out
    assert run_cli(warehouse, "latest", "--tickers", "GOOD", "--rows", 3) == cli.OK
    stdout = capsys.readouterr().out
    assert "9.25" in stdout and "8.75" not in stdout
    assert run_cli(warehouse, "audit", "--changes-only") == cli.OK


def test_retries_are_configurable(spark, warehouse):
    # math.sqrt always raises when called with a ticker and dates, so every download attempt fails.
    run_cli(
        warehouse,
        "run",
        "--download",
        "math:sqrt",
        "--tickers",
        "A",
        "--attempts",
        4,
        "--base-pause",
        0,
    )
    statuses = spark.read.option("recursiveFileLookup", True).parquet(
        warehouse.folder("fetch_statuses").path
    )
    assert statuses.select("status", "attempts", "pause_seconds").collect() == [
        ("failed", 4, 0)
    ]


def test_audit_respects_profile_option(warehouse):
    warehouse.bars().create()
    assert run_cli(warehouse, "audit") == cli.EXIT_NOT_READY
    assert run_cli(warehouse, "audit", "--profile", "guide") == cli.OK


def test_browse_excludes_bars_after_end_date(spark, warehouse, capsys):
    warehouse.bars().upsert(make_df(spark, history("GOOD", [10.25, 11.75])))
    assert (
        run_cli(warehouse, "browse", "--tickers", "GOOD", "--end", "2024-03-07")
        == cli.OK
    )
    stdout = capsys.readouterr().out
    assert "10.25" in stdout and "11.75" not in stdout


def test_repair_recovers_from_partial_failure_and_is_idempotent(
    spark, warehouse, raw, monkeypatch
):
    stored = (
        history("GOOD", [5, -1])
        + history("ZERO", [0])
        + history("EARLY", [7], date(2024, 3, 12))
    )
    warehouse.bars().upsert(make_df(spark, stored))
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "remove")
        assert run_cli(warehouse, "repair", "--input", raw) == cli.EXIT_FAILURE
    assert warehouse.bars().read().count() == 4
    for _ in range(2):
        assert run_cli(warehouse, "repair", "--input", raw) == cli.OK
        assert column(warehouse.bars().read(), "close") == [5, 11]
        assert column(warehouse.quarantined_bars().read(), "close") == [7, -1, 0]
