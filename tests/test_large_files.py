"""Tests for verifying files too large to load into task memory. All file contents, valid or corrupt, are synthetic."""

import gzip

import pytest

from barwarden.sources.files import extract_bar_files
from barwarden.sources.verification import verify_files
from tests.frames import FRIDAY, column, history, make_raw_df, weekdays
from tests.test_file_sources import (
    write_landed_file,
    parquet_bytes,
    collect_reject_reasons,
)


def test_large_non_parquet_file_is_quarantined_and_valid_files_load(spark, tmp_path):
    write_landed_file(
        tmp_path, "A.parquet", parquet_bytes({"Date": [FRIDAY], "Close": [1.0]})
    )
    with open(tmp_path / "B.json", "wb") as sparse_file:
        sparse_file.truncate(300 << 20)
    result = extract_bar_files(spark, str(tmp_path), verify=True)
    assert column(result.bars, "close") == [1]
    assert collect_reject_reasons(result.rejects) == [("B.json", "undecodable")]


def test_parquet_scan_verification_matches_in_memory_verification(spark, tmp_path):
    valid_bytes = parquet_bytes({"Date": [FRIDAY], "Close": [1.0]})
    write_landed_file(tmp_path, "A [1].parquet", valid_bytes)
    write_landed_file(tmp_path, "B.parquet", parquet_bytes({"date": ["2024-03-08"]}))
    write_landed_file(
        tmp_path, "C.parquet", valid_bytes[:4] + bytes(30) + valid_bytes[34:]
    )
    write_landed_file(tmp_path, "D.parquet", valid_bytes[:-9])
    write_landed_file(tmp_path, "E.parquet", parquet_bytes({"user": [1]}))
    write_landed_file(
        tmp_path,
        "F.parquet",
        parquet_bytes({"Date": [FRIDAY], "Close": [1], "close": [2]}),
    )
    in_memory, scanned = (
        verify_files(spark, str(tmp_path), True, max_bytes)
        for max_bytes in (1 << 20, 10)
    )
    assert len(scanned.unusable()) == 4
    assert collect_reject_reasons(scanned.rejects()) == collect_reject_reasons(
        in_memory.rejects()
    )
    assert column(scanned.rejects(), "landed_at", ["file_path"]) == column(
        in_memory.rejects(), "landed_at", ["file_path"]
    )
    assert scanned.by_shape() == in_memory.by_shape()


def test_scan_verification_rejects_truncated_and_non_gzip_files(spark, tmp_path):
    csv_bytes = "\n".join(
        ["Date,Close", *(f"{day},1" for day in weekdays(300))]
    ).encode()
    for name, content in {
        "A": gzip.compress(csv_bytes),
        "B": gzip.compress(csv_bytes)[:-40],
        "C": csv_bytes,
    }.items():
        write_landed_file(tmp_path, f"{name}.csv.gz", content)
    result = verify_files(spark, str(tmp_path), as_parquet=False, max_bytes=10)
    assert collect_reject_reasons(result.rejects()) == [
        ("B.csv.gz", "undecodable"),
        ("C.csv.gz", "undecodable"),
    ]


def test_scan_verification_raises_on_checksum_error(spark, tmp_path):
    make_raw_df(spark, history("A", [1])).coalesce(1).write.parquet(
        str(tmp_path / "raw")
    )
    (crc_file,) = (tmp_path / "raw").glob(".part*.crc")
    valid_bytes = crc_file.read_bytes()
    crc_file.write_bytes(valid_bytes[:8] + b"xxxx" + valid_bytes[12:])
    with pytest.raises(Exception, match="Checksum error"):
        verify_files(spark, str(tmp_path / "raw"), as_parquet=True, max_bytes=10)
