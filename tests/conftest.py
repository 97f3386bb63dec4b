import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tagloom.session import configure


def data_root(scale: str) -> str:
    """Folder of the catalog tables at one scale (``sf0.001``, ``sf0.01``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tagloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="tagloom-ckpt-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="tagloom-out-", dir="/tmp")
