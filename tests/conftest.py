import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from wattloom.session import create_local_session
from wattloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
    }
    session = create_local_session(
        min(os.cpu_count(), 8), memory="6g", settings=settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root) -> str:
    """Return the path to a dataset with enough devices to measure the accuracy of fitted models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows appended to every table."""
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_root / "sf0.001", directory)
    return str(directory)


@pytest.fixture(params=["awkward_dir", "fleet_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_dir(tmp_path) -> Path:
    directory = tmp_path / "landing"
    directory.mkdir()
    return directory
