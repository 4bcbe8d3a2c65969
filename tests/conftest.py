import os
from pathlib import Path

import pytest

from rostermart.session import build_session
from tests.messy_firm import write_dirty_dataset
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_dirty_dataset(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins, since the employee dimension is too large to broadcast in production."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
