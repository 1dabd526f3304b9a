import tempfile

import pytest

from stockflow.session import build_session
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="stockflow-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="stockflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def folders():
    root = data_dir()
    return {"small": f"{root}/sf0.001", "medium": f"{root}/sf0.01", "odd": f"{root}/odd"}
