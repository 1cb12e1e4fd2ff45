"""Test how a large upsert preserves existing rows that it does not update."""

import pytest

from barwarden.operators import joins
from barwarden.schemas import BARS
from barwarden.storage import tables
from barwarden.storage.layout import Layout
from tests.frames import FRIDAY, column, make_df

N_STORED = 5000


def bars(spark, ticker_ids, close):
    return make_df(
        spark,
        [{"ticker": f"T{i:04d}", "date": FRIDAY, "close": close} for i in ticker_ids],
    )


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 1)
    table = tables.KeyedTable(spark, str(tmp_path / "bars"), Layout(BARS))
    table.upsert(bars(spark, range(N_STORED), 0))
    return table


def test_large_upsert_does_not_shuffle_existing_values(spark, table, write_plans):
    expected = [0] * N_STORED
    for step in (3, 7, 1):
        table.upsert(bars(spark, range(0, N_STORED, step), step))
        expected = [close if i % step else step for i, close in enumerate(expected)]
        assert "Exchange hashpartitioning" not in write_plans[-1]
        assert column(table.read(), "close") == expected


def test_upsert_falls_back_to_joining_full_rows_above_broadcast_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BLOCKS", 1)
    table.upsert(bars(spark, range(2), 1))
    assert column(table.read(), "close") == [1, 1] + [0] * (N_STORED - 2)
