"""Shared fixtures: a local Spark session and the sample datasets."""

import os
import re
from collections import defaultdict
from pathlib import Path

import pytest

from searchtrail.session import build_session
from searchtrail.storage.table import Table
from searchtrail.storage.warehouse import Warehouse
from tests.helpers import FORCE_SKEW_SETTINGS, session_settings, write_dataset
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "searchtrail-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The sample data spans a DST transition in this zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(datasets) -> str:
    return str(datasets / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(datasets) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def large_data(datasets) -> str:
    return str(datasets / "sf0.1")


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, FORCE_SKEW_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix="test_")


@pytest.fixture
def partitions_read(monkeypatch) -> dict[str, set[str]]:
    """Record the partitions scanned per table path since the returned dict was last cleared."""
    scanned_partitions = defaultdict(set)
    original_scan = Table._scan

    def scan_spy(table, *args):
        df = original_scan(table, *args)
        scanned_partitions[table.path].update(
            re.findall(r"partition_no=(-?\d+)", " ".join(df.inputFiles()))
        )
        return df

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_partitions
