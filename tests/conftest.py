import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from dockpulse.session import build_session
from dockpulse.streaming.runtime import StreamJob
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a zone with DST and a half-hour offset to expose time zone bugs."""
    settings = {
        "spark.master": "local[8, 2]",  # Retry a failed task once, to mimic a cluster.
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
    }
    session = build_session("dockpulse tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic input tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, nulls and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def job(spark, tmp_path):
    """Create a streaming job that processes all available data and then stops."""
    return StreamJob(spark, str(tmp_path / "job"), interval=None)


@pytest.fixture(scope="session")
def computed_cases():
    """Cache the futures that :func:`side_by_side` creates for test cases that have not run yet."""
    return {}


@pytest.fixture
def side_by_side(request, computed_cases):
    """Return a helper that calls a function with the current test case's parameters.

    A small Spark job leaves most cores idle, so a test's first case runs the calls for all its
    selected cases concurrently. Each case still gets its own result or exception.
    """

    def get_result(compute):
        if request.node not in computed_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                for case in cases:
                    computed_cases[case] = pool.submit(compute, **case.callspec.params)
        return computed_cases.pop(request.node).result()

    return get_result
