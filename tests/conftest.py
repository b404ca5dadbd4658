import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from scorebook.session import build_session

    s = build_session("scorebook-tests", master="local[8]", shuffle_partitions=8)
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-tests-"))
    yield s
    s.stop()


@pytest.fixture()
def workdir(spark):
    from scorebook.session import new_work_dir

    return new_work_dir(spark, "tests")
