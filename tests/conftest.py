import tempfile

import pytest

from tickerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tickerlake-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-ckpt-"))
    yield session
    session.stop()
