"""Tests for loading full price histories into a table."""

from barwarden.queries.common import create_seeded_warehouse
from barwarden.sources.dataset import Dataset
from tests.frames import column, make_df, history


def test_seeding_shuffles_once_and_keeps_last_duplicate(spark, tmp_path, write_plans):
    rows = history("A", [1, 2]) + history("A", [3]) + history(None, [4])
    make_df(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "stored_bars.parquet")
    )
    assert column(
        create_seeded_warehouse(Dataset(spark, str(tmp_path))).bars().read(), "close"
    ) == [1, 3]
    assert [plan.count("Exchange hashpartitioning") for plan in write_plans] == [1]
