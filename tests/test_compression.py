"""Test the Parquet compression codec used by the bars table."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.frames import make_df, history


def test_table_files_are_written_with_zstandard(spark, warehouse):
    warehouse.bars().upsert(make_df(spark, history("A", [1])))
    (uri,) = warehouse.bars().read().inputFiles()
    assert (
        pq.read_metadata(urlparse(uri).path).row_group(0).column(0).compression
        == "ZSTD"
    )
