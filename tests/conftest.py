import os
from pathlib import Path

import pytest

from rosterflow.session import build_session
from tests.support.data import Data
from tests.support.odd_tables import make_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="check the jobs on this folder instead of the usual three",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--data", None) or [
            "sample",
            "odd",
            "empty",
        ]
        metafunc.parametrize("data", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",  # Retry failed tasks, as on a cluster.
        {
            "spark.sql.shuffle.partitions": "8",
            # A zone with a half-hour UTC offset exposes any dependence on session-local days or hours.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_stream_is_left_running(request):
    yield
    if "spark" in request.fixturenames:
        assert not request.getfixturevalue("spark").streams.active


@pytest.fixture(scope="session")
def sample():
    return Data(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def stated(request):
    """Return the dataset that the SQL statements run against."""
    data_dirs = request.config.getoption("--data", None)
    return Data(Path(data_dirs[0])) if data_dirs else request.getfixturevalue("sample")


@pytest.fixture(scope="session")
def large():
    return Data(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return Data.write(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Data.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(request):
    """Provide the sample, edge-case and empty datasets in turn, unless overridden by ``--data``."""
    return (
        Data(Path(request.param))
        if os.sep in request.param
        else request.getfixturevalue(request.param)
    )
