import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tillwatch.session import build_session
from tillwatch.sources.datasets import read_silver
from tillwatch.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Differs from the shuffle partition count to catch code that confuses the two.
        "spark.tillwatch.statePartitions": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset and a DST transition in March expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tillwatch-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of about 12,000 realistic events."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset 10x the sample size, large enough to evaluate estimates and models."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def awkward_events(spark, awkward_dir):
    return read_silver(spark, awkward_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
