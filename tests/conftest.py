import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pricelens.session import build_session

    s = build_session("local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        # Tests run without a cluster: the shared folder is a fresh local one.
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's shared folder for one test."""
    from pricelens.session import new_output_dir

    return new_output_dir(spark, "test")
