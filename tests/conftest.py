"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tests.data import ExampleDataset, write_dirty_copy, write_tables
from tierpay.session import start_session

# The tests run many short queries, so the JVM's optimising JIT compiler costs more than it saves.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables with added nulls, duplicate rows and duplicate keys."""
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("dirty"))


@pytest.fixture
def example() -> ExampleDataset:
    return ExampleDataset()


@pytest.fixture
def stored(tmp_path_factory):
    """Provide a function that writes lists of rows as tables in a new directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)
