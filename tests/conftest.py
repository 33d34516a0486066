"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.messy_data import write_messy_tables
from tests.support import SCHEMAS, append_input_rows, temporary_conf
from touchline.operators import skew
from touchline.session import create_local_session
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone; this one has a DST transition partway through the feed.
        "spark.sql.session.timeZone": "America/New_York",
        # Limit AQE partition coalescing so small tables still span multiple tasks, as large ones do.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    session = create_local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-table code paths on small inputs by disabling broadcast joins and splitting hot keys."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    with temporary_conf(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ), temporary_conf(spark, "spark.sql.shuffle.partitions", 12):
        yield


def _get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("messy")
    write_messy_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_input_rows(directory, table, [])
    return str(directory)


@pytest.fixture(params=["small", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over the small, messy and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
