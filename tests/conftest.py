import os
import tempfile
from pathlib import Path

import pytest

from reachcast.session import build_session

# Python workers import the library from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reachcast-test-")
    session = build_session(
        "reachcast-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    yield session
    session.stop()
