"""Tests for bulk files and landing folders on a real file system. All file contents, valid or corrupt, are synthetic."""

import gzip
import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwarden.clock import DateRange
from barwarden.operators.cleaning import clean_bars
from barwarden.operators.selection import universe_of
from barwarden.plans.daily import DailyJob
from barwarden.plans.drop_load import load_drops
from barwarden.sources import drops
from barwarden.sources.dataset import Dataset
from barwarden.sources.files import FileSource, extract_bar_files, read_bar_files
from barwarden.sources.landing import read_folder, read_folder_stream
from barwarden.sources.verification import verify_files
from barwarden.streaming.drops import DropWatcher
from tests.comparison import assert_same_table
from tests.frames import CLOCK, FRIDAY, column, history, make_raw_df, weekdays


def write_landed_file(folder, name, content, hour=0):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    landed_at = datetime(2024, 3, 10, hour, tzinfo=UTC).timestamp()
    os.utime(folder / name, (landed_at, landed_at))


def test_bulk_csv_normalizes_schema_and_preserves_row_order(spark, tmp_path):
    lines = [
        "Date,Adj. Close,CLOSE,Volume",
        "2024-03-07,1,10,12.7",
        "2024-03-08,1,x,x",
        "2024-03-07,1,99,1",
    ]
    write_landed_file(tmp_path, "^A B+_1.csv", "\n".join(lines))
    cleaned_df = clean_bars(read_bar_files(spark, str(tmp_path), "csv"), CLOCK).orderBy(
        "date"
    )
    assert cleaned_df.select("ticker", "close", "volume").collect() == [
        ("^A B+", 10, 12),
        ("^A B+", 10, 0),
    ]


def test_bulk_json_is_filtered_by_universe_and_date_range(spark, tmp_path, warehouse):
    bars = [("A", "2024-03-07", 1.5), ("A", "2024-03-08", 2), ("B", "2024-03-07", "3")]
    lines = (
        json.dumps({"Ticker": ticker, "Date": day, "Close": close})
        for ticker, day, close in bars
    )
    write_landed_file(tmp_path, "all.json", "\n".join(lines))
    source = FileSource(str(tmp_path / "all.json"), "json")
    date_range = DateRange(date(2024, 3, 7), date(2024, 3, 8))
    DailyJob(
        source, universe_of(spark, ["A"]), warehouse, CLOCK, dates=date_range
    ).load()
    assert column(warehouse.bars().read(), "close") == [1.5]


def test_parquet_without_ingest_seq_keeps_first_duplicate(spark, tmp_path):
    raw_df = make_raw_df(spark, history("A", [10]) + history("A", [11])).drop(
        "ingest_seq"
    )
    raw_df.coalesce(1).write.parquet(str(tmp_path / "raw"))
    assert column(
        clean_bars(read_bar_files(spark, str(tmp_path / "raw")), CLOCK), "close"
    ) == [10]


def test_ticker_is_inferred_from_file_name(spark, tmp_path):
    for name in ("AAPL.csv", "BRK.B.CSV"):
        write_landed_file(tmp_path, name, "Date,Close\n2024-03-08,1\n")
    assert column(read_bar_files(spark, str(tmp_path), "csv"), "ticker") == [
        "AAPL",
        "BRK.B",
    ]
    write_landed_file(tmp_path, ".SPX.csv", "Date,Close\n2024-03-08,1\n")
    with pytest.raises(ValueError, match=".SPX.csv"):
        read_bar_files(spark, str(tmp_path), "csv")


@pytest.mark.parametrize(
    "day",
    [FRIDAY, "2024-03-08", datetime(2024, 3, 8), datetime(2024, 3, 8, tzinfo=UTC)],
)
def test_parquet_read_normalizes_schema_and_infers_ticker(spark, tmp_path, day):
    columns = {
        "Date": [day],
        "Adj Close": [1.5],
        "Stock Splits": ["2"],
        "Volume": [1200],
    }
    pq.write_table(pa.table(columns), tmp_path / "AAPL.parquet")
    bars_df = read_bar_files(spark, str(tmp_path)).select(
        "ticker", "date", "adj_close", "stock_splits", "volume", "open"
    )
    assert bars_df.collect() == [("AAPL", FRIDAY, 1.5, 2, 1200, None)]


def test_deduplication_across_files_keeps_row_from_first_file(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist(history("A", [9, 10])), tmp_path / "1.parquet")
    pq.write_table(pa.Table.from_pylist(history("A", [11])), tmp_path / "2.parquet")
    assert column(clean_bars(read_bar_files(spark, str(tmp_path)), CLOCK), "close") == [
        9,
        10,
    ]


def test_bulk_column_name_collision_raises(spark, tmp_path):
    write_landed_file(tmp_path, "A_1.csv", "Date,Adj Close,Adj. Close\n")
    with pytest.raises(ValueError, match="adj_close"):
        read_bar_files(spark, str(tmp_path), "csv")


@pytest.fixture
def splitting(spark):
    """Return a Spark session that reads even small files as multiple input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "100")
    return session


def collect_rejects(rejects_df):
    columns = [
        "substring_index(file_path, '/', -1)",
        "whole_file",
        "reason",
        "record",
        "n_lines",
    ]
    return sorted(rejects_df.selectExpr(*columns).collect())


def test_load_quarantines_invalid_lines_and_files_once_and_keeps_valid_rows(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "exports"
    lines = [
        "A,2024-03-06,1,1",
        "A,2024-03-07,2",
        "A,2024-03-07,2",
        'A,"2024-03-07,2,2',
        "B,someday,3,3",
    ]
    write_landed_file(
        folder,
        "1.csv",
        "\n".join(
            ["Ticker,Date,Open,Close", *lines, "A,2024-03-07,4,4", "B,2024-03-08,5,5,5"]
        ),
    )
    write_landed_file(
        folder,
        "2.csv",
        '\ufeffClose,"Note, free",Date,Volume,Ticker\r\n6,"a, ""b""",2024-03-08,9,B\r\n\r\n7,,,,B',
    )
    write_landed_file(folder, "3.csv", "a,b\n1,2\n3,4\n")
    write_landed_file(folder, "4.csv", "Ticker,Date,Close,CLOSE\nA,2024-03-05,8,8\n")
    write_landed_file(folder, "5.csv", "A,2024-03-04,9,9\n")
    write_landed_file(folder, ".6.csv", "Ticker,Date,Close\nA,2024-03-01,10\n")
    job = DailyJob(
        FileSource(str(folder), "csv"), universe_of(spark, "AB"), warehouse, CLOCK
    )
    job.load()
    result = replace(job, clock=CLOCK.days_later(1)).run()
    assert column(job.table.read(), "close") == [1, 4, 6]
    assert collect_rejects(warehouse.rejected_records().read()) == collect_rejects(
        result.rejects
    )
    assert collect_rejects(result.rejects) == [
        (".6.csv", True, "hidden_name", "", None),
        ("1.csv", False, "bad_date", "B,someday,3,3", 1),
        ("1.csv", False, "cell_count", 'A,"2024-03-07,2,2', 1),
        ("1.csv", False, "cell_count", "A,2024-03-07,2", 2),
        ("1.csv", False, "cell_count", "B,2024-03-08,5,5,5", 1),
        ("3.csv", True, "no_date_column", "a,b", 3),
        ("4.csv", True, "name_collision", "ticker,date,close,close", 2),
        ("5.csv", True, "no_date_column", "", 1),
    ]


def test_mixed_folder_infers_format_from_extension(spark, tmp_path):
    truncated_json = '{"ticker":"A","date":"2024-03-07",'
    write_landed_file(
        tmp_path,
        "1.jsonl",
        f'{truncated_json}\n{{"Date":"2024-03-07","Ticker":"A","Close":2,"Open":NaN}}\n{{"close":3}}\n',
    )
    write_landed_file(tmp_path, "2.json", '{"user":1}\n{"user":2\n')
    write_landed_file(tmp_path, "3.json", truncated_json)
    write_landed_file(
        tmp_path, "B.csv.gz", gzip.compress(b"Date,Close\n2024-03-08,-inf\n")
    )
    write_landed_file(tmp_path, "notes.pdf", b"%PDF\xff\n")
    result = extract_bar_files(spark, str(tmp_path), "mixed")
    assert sorted(result.bars.select("ticker", "open", "close").collect()) == [
        ("A", None, 2),
        ("B", None, -1e999),
    ]
    assert collect_rejects(result.rejects) == [
        ("1.jsonl", False, "bad_json", truncated_json, 1),
        ("1.jsonl", False, "no_date_column", '{"close":3}', 1),
        ("2.json", True, "no_date_column", '{"user":1}', 2),
        ("3.json", False, "bad_json", truncated_json, 1),
        ("notes.pdf", True, "unknown_format", "", 1),
    ]


def parquet_bytes(columns):
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue().to_pybytes()


def collect_reject_reasons(rejects_df):
    return [(name, reason) for name, _, reason, _, _ in collect_rejects(rejects_df)]


def test_corrupt_gzip_files_load_no_rows_and_are_quarantined_once(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "exports"
    csv_bytes = "\n".join(
        ["Date,Close", *(f"{day},1" for day in weekdays(300))]
    ).encode()
    write_landed_file(
        folder,
        "A.csv.gz",
        gzip.compress(b"Date,Close\n2024-03-07,1\n")
        + gzip.compress(b"2024-03-08,2\ncut\n"),
    )
    write_landed_file(folder, "B.csv.gz", gzip.compress(csv_bytes)[:-40])
    write_landed_file(folder, "C '%.csv.gz", csv_bytes)
    write_landed_file(folder, "D.csv", "Date,Close\n2024-03-08,3\n")
    job = DailyJob(
        FileSource(str(folder), "mixed"), universe_of(spark, "ABD"), warehouse, CLOCK
    )
    job.load()
    job.load()
    assert column(job.table.read(), "close") == [1, 2, 3]
    expected = [
        ("A.csv.gz", "cell_count"),
        ("B.csv.gz", "undecodable"),
        ("C '%.csv.gz", "undecodable"),
    ]
    assert collect_reject_reasons(warehouse.rejected_records().read()) == expected


def test_reads_parquet_with_different_schemas_and_rejects_invalid_files(
    spark, tmp_path
):
    write_landed_file(
        tmp_path,
        "A.parquet",
        parquet_bytes({"Date": [FRIDAY], "Adj Close": [1.5], "Volume": [100]}),
    )
    write_landed_file(
        tmp_path,
        "^B [1].parquet",
        parquet_bytes({"date": ["2024-03-08"], "adj_close": [2], "Volume": [0.5]}),
    )
    expected = [("A", FRIDAY, 1.5, 100), ("^B [1]", FRIDAY, 2, 0.5)]
    columns = ("ticker", "date", "adj_close", "volume")
    assert (
        sorted(read_bar_files(spark, str(tmp_path)).select(*columns).collect())
        == expected
    )
    write_landed_file(tmp_path, "C.parquet", parquet_bytes({"Date": [FRIDAY]})[:-9])
    write_landed_file(tmp_path, "D.parquet", parquet_bytes({"user": [1]}))
    write_landed_file(
        tmp_path,
        "E.parquet",
        parquet_bytes({"Date": [FRIDAY], "Close": [1], "close": [2]}),
    )
    write_landed_file(tmp_path, "F.parquet", b"")
    result = extract_bar_files(spark, str(tmp_path))
    assert sorted(result.bars.select(*columns).collect()) == expected
    assert collect_reject_reasons(result.rejects) == [
        ("C.parquet", "undecodable"),
        ("D.parquet", "no_date_column"),
        ("E.parquet", "name_collision"),
    ]


def test_verification_detects_corrupt_data_with_valid_footer_and_keeps_partition_columns(
    spark, tmp_path
):
    valid_bytes = parquet_bytes({"Date": [FRIDAY], "Close": [1.0]})
    write_landed_file(
        tmp_path / "ticker=B",
        "0.parquet",
        valid_bytes[:4] + bytes(30) + valid_bytes[34:],
    )
    assert extract_bar_files(spark, str(tmp_path), verify=True).bars.isEmpty()
    write_landed_file(tmp_path / "ticker=A", "1.parquet", valid_bytes)
    result = extract_bar_files(spark, str(tmp_path), verify=True)
    assert result.bars.select("ticker", "close").collect() == [("A", 1)]
    assert collect_reject_reasons(result.rejects) == [("0.parquet", "undecodable")]


def test_files_over_max_bytes_are_still_read(spark, tmp_path):
    write_landed_file(tmp_path, "A.parquet", parquet_bytes({"Date": [FRIDAY]}))
    write_landed_file(tmp_path, "B.parquet", "cut")
    result = verify_files(spark, str(tmp_path), as_parquet=True, max_bytes=10)
    assert result.by_shape() == [[f"file:{tmp_path}/A.parquet"]]
    assert result.unusable() == [f"file:{tmp_path}/B.parquet"]


def test_file_system_checksum_error_fails_read(spark, tmp_path):
    make_raw_df(spark, history("A", [1])).coalesce(1).write.parquet(
        str(tmp_path / "raw")
    )
    (crc_file,) = (tmp_path / "raw").glob(".part*.crc")
    crc_file.write_bytes(crc_file.read_bytes()[:8].ljust(crc_file.stat().st_size, b"x"))
    with pytest.raises(Exception, match="Checksum error"):
        extract_bar_files(spark, str(tmp_path / "raw"), verify=True)


def test_read_handles_empty_folder_and_discovers_partition_columns(spark, tmp_path):
    assert read_bar_files(spark, str(tmp_path), "mixed").isEmpty()
    write_landed_file(
        tmp_path / "ticker=AAPL", "part-0.csv", "Date,Close\n2024-03-08,1\n"
    )
    assert read_bar_files(spark, str(tmp_path), "csv").select(
        "ticker", "close"
    ).collect() == [("AAPL", 1)]


def test_bulk_file_preserves_header_and_row_order_across_splits(splitting, tmp_path):
    days = weekdays(200)
    write_landed_file(
        tmp_path,
        "A.csv",
        "\n".join(
            ["Close,Date", *(f"{close},{day}" for close in (1, 2) for day in days)]
        ),
    )
    assert splitting.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    assert (
        column(
            clean_bars(read_bar_files(splitting, str(tmp_path), "csv"), CLOCK), "close"
        )
        == [1] * 200
    )


def test_landed_file_preserves_header_and_line_numbers_across_splits(
    splitting, tmp_path
):
    lines = [
        "Close,Date",
        *(f"{line_no},{day}" for line_no, day in enumerate(weekdays(400), 2)),
    ]
    lines[100], lines[300] = "", "cut"
    write_landed_file(tmp_path, "A_1.csv", "\r\n".join(lines))
    files_df = read_folder(splitting, str(tmp_path))
    assert files_df.select("split_start").distinct().count() > 4
    parsed_df = drops.parse_lines(files_df)
    assert drops.get_rejected_lines(parsed_df).collect() == [
        ("A_1.csv", 301, "cell_count", "cut")
    ]
    expected = [
        (line_no, line_no) for line_no in range(2, 402) if line_no not in (101, 301)
    ]
    assert (
        sorted(drops.get_accepted_bars(parsed_df).select("line_no", "close").collect())
        == expected
    )


def test_folder_and_table_sources_parse_identically(spark, sample_dir, tmp_path):
    table_df = Dataset(spark, sample_dir)["drop_files"]
    for row in table_df.collect():
        write_landed_file(tmp_path, row.file_name, row.body or "")
    folder_df = read_folder(spark, str(tmp_path))
    for parse in (drops.parse_lines, drops.header_inventory):
        assert_same_table(
            parse(folder_df).drop("landed_at"),
            parse(table_df).drop("landed_at").toArrow(),
        )


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    write_landed_file(
        folder,
        "^A_1.csv",
        "\ufeffClose,Date\r\n10,2024-03-06\r\n\r\n11,2024-03-07\r\ncut\r\n12,someday\r\n",
        hour=2,
    )
    write_landed_file(
        folder,
        "^A_2.jsonl",
        '{"Date":"2024-03-07","Open":"5"}\n{"Date":"2024-03-08"} x\n{"a":1,"A":2}\n',
        hour=3,
    )
    write_landed_file(folder, "^A_3.csv", b"Day,Close\xff\n2024-03-08,1\n")
    write_landed_file(folder, "^A_4.csv.tmp", "Date,Close\n2024-03-08,1\n")
    return folder


def test_folder_load_is_idempotent_and_reports_all_rejects(spark, landing, warehouse):
    for _ in range(2):
        rejects_df = load_drops(
            read_folder(spark, str(landing)),
            universe_of(spark, ["^A"]),
            warehouse,
            CLOCK,
        )
    assert warehouse.bars().read().orderBy("date").select(
        "open", "close"
    ).collect() == [(None, 10), (5, None)]
    assert sorted(rejects_df.collect()) == [
        ("^A_1.csv", 5, "cell_count", "cut"),
        ("^A_1.csv", 6, "bad_date", "12,someday"),
        ("^A_2.jsonl", 2, "bad_json", '{"Date":"2024-03-08"} x'),
        ("^A_2.jsonl", 3, "name_collision", '{"a":1,"A":2}'),
        ("^A_3.csv", 0, "no_date_column", None),
        ("^A_4.csv.tmp", 0, "unknown_format", None),
    ]


def test_watcher_loads_each_file_once_in_arrival_order(spark, landing, warehouse):
    watcher = DropWatcher(universe_of(spark, ["^A"]), warehouse, CLOCK)
    watcher.run(read_folder_stream(spark, str(landing), files_per_batch=3))
    write_landed_file(
        landing, "^A_0.csv", "Date,Close\n2024-03-05,8\n2024-03-06,9\n", hour=1
    )
    watcher.run(read_folder_stream(spark, str(landing)))
    files_before = set(warehouse.bars().read().inputFiles())
    watcher.run(read_folder_stream(spark, str(landing)))
    watcher.apply(read_folder(spark, str(landing)))

    assert set(warehouse.bars().read().inputFiles()) == files_before
    assert column(warehouse.bars().read(), "close") == [8, 10, None]
    assert column(watcher.rejects(), "line_no", ["file_name", "line_no"]) == [
        5,
        6,
        2,
        3,
        0,
        0,
    ]
    assert watcher.rejects().where("reason = 'cell_count'").first().line_text == "cut"
    ledger_df = watcher.ledger().select(
        "file_name", "landed_at", "rows_read", "rows_loaded", "rows_current"
    )
    assert sorted(ledger_df.collect()) == [
        ("^A_0.csv", datetime(2024, 3, 10, 1), 2, 2, 1),
        ("^A_1.csv", datetime(2024, 3, 10, 2), 2, 2, 1),
        ("^A_2.jsonl", datetime(2024, 3, 10, 3), 1, 1, 1),
        ("^A_3.csv", datetime(2024, 3, 10, 0), 0, 0, 0),
        ("^A_4.csv.tmp", datetime(2024, 3, 10, 0), 0, 0, 0),
    ]


def test_empty_file_is_quarantined(spark, tmp_path):
    assert read_folder(spark, str(tmp_path)).isEmpty()
    write_landed_file(tmp_path, "^A B_1.csv", "")
    write_landed_file(tmp_path, "^A B_2.csv", "Date\n")
    write_landed_file(tmp_path, "_SUCCESS", "")
    write_landed_file(tmp_path / "archive", "OLD_1.csv", "Date\n")
    rejects_df = drops.get_rejected_lines(
        drops.parse_lines(read_folder(spark, str(tmp_path)))
    )
    assert rejects_df.collect() == [("^A B_1.csv", 0, "empty_file", None)]


def test_batch_load_and_ledger_include_hidden_and_empty_files(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "landing"
    universe = universe_of(spark, [".SPX", "A"])
    for name in (".SPX_1.csv", "_1.csv", "A_1.csv", ".A_3.csv.part", ".A_4.csv.crc"):
        write_landed_file(folder, name, "Date,Close\n2024-03-08,1\n", hour=1)
    for name in ("A_2.csv", "_SUCCESS"):
        write_landed_file(folder, name, "", hour=1)
    write_landed_file(folder / "_temporary", "A_5.csv", "Date,Close\n")
    rejects_df = load_drops(read_folder(spark, str(folder)), universe, warehouse, CLOCK)
    assert column(warehouse.bars().read(), "ticker") == [".SPX", "A"]
    assert column(rejects_df, "reason", ["file_name"]) == [
        "unknown_format",
        "empty_file",
    ]

    watcher = DropWatcher(
        universe, replace(warehouse, location=str(tmp_path / "watched")), CLOCK
    )
    watcher.watch(str(folder))
    files_before = set(watcher.ledger().inputFiles())
    watcher.watch(str(folder))
    assert set(watcher.ledger().inputFiles()) == files_before
    assert (
        column(watcher.ledger(), "landed_at", ["file_name"])
        == [datetime(2024, 3, 10, 1)] * 5
    )
    assert sorted(
        watcher.ledger().select("file_name", "rows_read", "rows_current").collect()
    ) == [
        (".A_3.csv.part", 0, 0),
        (".SPX_1.csv", 1, 1),
        ("A_1.csv", 1, 1),
        ("A_2.csv", 0, 0),
        ("_1.csv", 1, 0),
    ]
