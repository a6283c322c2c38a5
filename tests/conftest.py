import os
import tempfile

import pytest

from marketpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketpulse-tests-")
    session = build_session("local[8]", app="marketpulse-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
