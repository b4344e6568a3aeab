from __future__ import annotations

import os
from pathlib import Path

import pytest

from abasto.session import build_session
from tests.awkward import awkward_tables
from tests.support import database, settings, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and midnight DST transitions expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    database.cache_clear()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def awkward_as_filed(spark, tmp_path_factory) -> str:
    """Write the edge-case tables with empty strings as nulls, as in a workbook or CSV file."""
    tables = {
        name: [
            {column: None if value == "" else value for column, value in row.items()}
            for row in rows
        ]
        for name, rows in awkward_tables().items()
    }
    return write_folder(tmp_path_factory.mktemp("filed"), tables)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
