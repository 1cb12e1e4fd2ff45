"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from barwarden.plans.warehouse import Warehouse
from barwarden.session import build_session
from barwarden.storage.tables import KeyedTable
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks and uses a DST time zone to expose time zone dependence."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Capture the physical plan of each write to a bar table, in order."""
    plans = []
    original_write_files = KeyedTable.write_files

    def explain_and_write(table, df, *args):
        if table.location.endswith("/bars"):
            df.explain()
            plans.append(capsys.readouterr().out)
        original_write_files(table, df, *args)

    monkeypatch.setattr(KeyedTable, "write_files", explain_and_write)
    return plans
