import os
import tempfile

import pytest

from basketlens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketlens-tests-")
    session = build_session(
        "local[*]",
        app_name="basketlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": scratch,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
