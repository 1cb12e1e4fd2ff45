"""Tests for splitting a file scan by key to parallelize deduplication."""

from barwarden.operators.deduplication import split_scan_by_key
from barwarden.queries import cleaning
from tests.frames import column, history, make_raw_df


def test_split_scan_preserves_all_rows_and_colocates_duplicate_keys(spark, tmp_path):
    raw_df = make_raw_df(
        spark, history("A", [1] * 300) * 2 + history(None, [1]) + [{"ticker": "A"}]
    )
    raw_df.coalesce(1).write.parquet(str(tmp_path / "raw"))
    scan_df = spark.read.parquet(str(tmp_path / "raw"))
    partitions = (
        split_scan_by_key(scan_df)
        .select("ingest_seq", "ticker", "date")
        .rdd.glom()
        .collect()
    )
    assert sorted(
        row.ingest_seq for partition in partitions for row in partition
    ) == list(range(602))
    key_counts = [len({row[1:] for row in partition}) for partition in partitions]
    assert sum(key_counts) == 302
    assert max(key_counts) < 150


def test_dedup_keep_first_processes_single_file_in_parallel(spark, tmp_path, capsys):
    make_raw_df(spark, history("A", [1, 2]) + history("A", [3])).write.parquet(
        str(tmp_path / "raw_bars.parquet")
    )
    deduplicated_df = cleaning.dedup_keep_first(spark, str(tmp_path))
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 3
    assert (column(deduplicated_df, "close"), column(deduplicated_df, "copies")) == (
        [1, 2],
        [1, 2],
    )


def test_guide_cleaning_deduplicates_single_file_in_parallel(spark, tmp_path, capsys):
    make_raw_df(spark, history("A", [None, 2]) + history("A", [3])).write.parquet(
        str(tmp_path / "raw_bars.parquet")
    )
    cleaned_df = cleaning.clean_bars_guide(spark, str(tmp_path))
    cleaned_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 3
    assert column(cleaned_df, "close") == [2, 2]
