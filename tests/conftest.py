import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("therapy-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(DATA_ROOT) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(DATA_ROOT) / "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
