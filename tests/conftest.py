"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lanetrace.session import (
    MAX_BROADCAST_BYTES_CONF,
    MAX_GROUP_ROWS_CONF,
    build_session,
    get_shared_folder,
)
from tests.support import configured

# Low thresholds force small inputs through the code paths for hot keys and large lookup tables.
LOW_LIMIT_CONF = {
    MAX_GROUP_ROWS_CONF: "8",
    MAX_BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture
def work_folder(spark):
    """Return a function that finds the single work directory the test created for a label."""
    root = Path(urlparse(get_shared_folder(spark)).path)
    existing_dirs = set(root.glob("**/lanetrace/*"))
    return lambda label: str(*set(root.glob(f"**/lanetrace/{label}-*")) - existing_dirs)


@pytest.fixture
def tight_limits(spark):
    with configured(spark, LOW_LIMIT_CONF):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request, spark):
    with configured(spark, LOW_LIMIT_CONF if request.param == "tight limits" else {}):
        yield
