import os

import pytest

from roadzones.session import build_session
from tests.support.builders import write_tables
from tests.support.odd_rows import build_edge_case_rows
from tests.support.world import ReferenceDataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_root, request):
    return os.path.join(tables_root, request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """Return a folder containing the sample tables plus handwritten edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        on_top_of=sample_dir,
        **build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def world(data_dir):
    return ReferenceDataset.read(data_dir)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def run(spark, data_dir):
    """Run a query on ``data_dir``, or on another folder, and return its rows as dicts."""

    def run_query(query, folder=data_dir):
        return query(spark, folder).toArrow().to_pylist(maps_as_pydicts="strict")

    return run_query
