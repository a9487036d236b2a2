import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from vitrina.session import build_session

    s = build_session("local[8]", app_name="vitrina-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster-provided checkpoint folder; use a fresh one.
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
