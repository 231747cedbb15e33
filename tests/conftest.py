from __future__ import annotations

import os
from pathlib import Path

import pytest

from edgewise.plans.sizing import session_settings
from edgewise.session import build_session
from tests.support import LARGE_DATA_SETTINGS

# The suite runs many tiny jobs, for which JIT optimization costs more time than it saves.
TEST_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("edgewise tests", "local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory of the sf0.001, sf0.01 and sf0.1 datasets, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths used for large datasets."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test twice: once with the query plans for small inputs and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
