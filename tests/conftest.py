import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they name their own shared folder.
    scratch = tempfile.mkdtemp(prefix="riverbed-tests-")
    session = (SparkSession.builder.master("local[4]").appName("riverbed-tests")
               .config("spark.checkpoint.dir", scratch)
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir", scratch))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture()
def tmp_tables(tmp_path):
    """A folder for tables a test builds itself."""
    return str(tmp_path)
