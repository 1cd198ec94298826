import os

import pytest

from tabulab.operators.joins import BROADCAST_BYTES_CONF
from tabulab.runtime import build_session
from tests.odd_tables import write_dirty_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tabulab-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    """Return the path to the smallest test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small():
    """Return the path to a test dataset large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tiny, tmp_path_factory):
    """Return the path to a copy of the smallest dataset with edge-case values and a hot key injected."""
    folder = tmp_path_factory.mktemp("odd")
    write_dirty_tables(tiny, folder)
    return str(folder)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large for a broadcast join."""
    with settings(
        spark,
        {BROADCAST_BYTES_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
