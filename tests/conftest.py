import tempfile

import pytest

from toxgrade.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("toxgrade-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="toxgrade-test-"))
    yield session
    session.stop()
