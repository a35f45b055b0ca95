import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    os.environ.setdefault("PYTHONPATH", ROOT)
    ckpt = tempfile.mkdtemp(prefix="cafebook-test-ckpt-")
    s = (SparkSession.builder.master("local[*]").appName("cafebook-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", os.environ.get("CAFEBOOK_TEST_SESSION_TZ", "UTC"))
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.cafebook.output.dir", tempfile.mkdtemp(prefix="cafebook-test-out-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
