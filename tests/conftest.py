import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cellar-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_out():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="cellar-out-")


# A small wine table made up for the tests: record key and line.
SMALL_WINE = [
    ("k1", "type_1,0,12.5,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,1.0,1.0,2.0,500.0"),
    ("k2", "type_1,0,12.5,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,1.0,1.0,2.0,500.0"),
    ("k3", "type_1,7,13.0,2.0,2.5,20.0,100.0,2.0,0.1,2.0,0.5,4.0,1.5,2.0,600.0"),
    ("k4", "type_2,0,11.0,2.0,2.5,20.0,100.0,2.0,0.2,2.0,0.5,2.5,0.5,2.0,700.0"),
    ("k5", "type_2,42,14.0,2.0,2.5,20.0,100.0,2.0,0.3,2.0,0.5,4.5,0.5,2.0,800.0"),
    ("k6", "type_3,0,10.5,2.0,2.5,20.0,100.0,2.0,0.4,2.0,0.5,0.5,1.0,2.0,900.0"),
    ("k7", "type_3,1,10.5,2.0,2.5,20.0,100.0,2.0,0.6,2.0,0.5,1.5,1.0,2.0,950.0"),
    ("k8", "type_3,10,10.5,2.0,2.5,20.0,100.0,2.0,0.7,2.0,0.5,2.5,1.0,2.0,990.0"),
]

# Odd lines made up for the tests: short, long, trailing empty, bad numbers.
ODD_WINE = [
    ("o1", None),
    ("o2", ""),
    ("o3", "type_1,3"),
    ("o4", "type_1,01,12.5,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,1.0,1.0,2.0,500.0,extra,more"),
    ("o5", "type_2,1,12.5,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,n/a,1.0,2.0,"),
    ("o6", "TYPE_1,2, 12.5 ,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,1e400,1.0,2.0,500.0"),
    ("o7", " type_1,１,12.5,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,NaN,1.0,2.0,500.0"),
    ("o8", "type_2, 7 ,1.0E-4,2.0,2.5,20.0,100.0,2.0,0.5,2.0,0.5,+.5,1.0,2.0,1.2.3"),
]


@pytest.fixture()
def small_wine(spark):
    return spark.createDataFrame(SMALL_WINE, "rec_key string, line string")


@pytest.fixture()
def odd_wine(spark):
    return spark.createDataFrame(SMALL_WINE + ODD_WINE, "rec_key string, line string")
