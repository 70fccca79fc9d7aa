import os
import tempfile

import pytest

from verdant.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", 4, checkpoint_dir=f"{work}/checkpoints", driver_memory="6g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sample folders sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work(spark):
    from verdant.session import fresh_folder

    return fresh_folder(spark, "test")
