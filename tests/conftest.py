import os

import pytest

from storepulse.operators.sequences import CHUNK_ROWS_CONFIG_KEY
from storepulse.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use an unusual UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def tiny_chunks(spark):
    """Lower the hot-key threshold so that even small inputs are split into chunks."""
    with session_settings(spark, {CHUNK_ROWS_CONFIG_KEY: "3"}):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )
