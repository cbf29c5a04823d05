"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_tables
from tillhouse.operators import components
from tillhouse.session import MIN_BLOCK_ROWS_KEY, build_session, overridden

# Each example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Yield a Spark session in a DST time zone; results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-table code paths on small inputs: disable auto-broadcast and split hot keys."""
    monkeypatch.setattr(components, "ONE_TASK_EDGES", 10)
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_BLOCK_ROWS_KEY: "10"}
    ):
        yield


@pytest.fixture(params=["small", "at_scale"])
def at_both_scales(request):
    """Run a test once with default settings and once with :func:`at_scale`."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
