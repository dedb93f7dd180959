import os
import tempfile
import uuid

import pytest

from cartflow.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="cartflow-tests", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def smallest():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """Small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(DATA_DIR, "odd")
    return path if os.path.isdir(path) else os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix=f"cartflow-{uuid.uuid4().hex[:6]}-")
