import os
from pathlib import Path

import pytest

from offermill.operators import joins
from offermill.session import build_session, session_options
from offermill.sources import scratch
from tests.awkward_tables import write_edge_case_tables

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"folders of TEST_DATA_DIR to check the queries on; '{EDGE_CASE_DATASET}' is built by the tests",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=0, help="draws other awkward tables"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True)


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, pytestconfig):
    output_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(output_dir, pytestconfig.getoption("--awkward-seed"))
    return str(output_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def own_scratch(tmp_path_factory, monkeypatch):
    """Provide a scratch directory isolated from other tests and sessions."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(scratch_dir))
    return scratch_dir


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        yield


@pytest.fixture
def data_dir(request, spark):
    if request.param != EDGE_CASE_DATASET:
        yield get_sample_data_dir(request.param)
        return
    request.getfixturevalue("as_if_large")
    # Some edge-case timestamps fall in this time zone's spring DST gap.
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield request.getfixturevalue("awkward_dir")
