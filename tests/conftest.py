import os
import tempfile

import pytest

from cityline.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="cityline-test-")})
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cityline-run-")
